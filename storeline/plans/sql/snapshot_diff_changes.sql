-- uses: order_versions
WITH snapshots AS (
    SELECT * FROM (SELECT *, unnest(['2025-06-23', '2025-06-30']) AS day FROM order_versions)
    WHERE epoch_ms(version_ms) <= day::DATE + INTERVAL 15 HOURS
    QUALIFY NOT deleted
        AND row_number() OVER (PARTITION BY day, id ORDER BY version_ms DESC, log_offset DESC) = 1
), compared AS (
    SELECT
        id, CASE WHEN a.id IS NULL THEN 'c' WHEN b.id IS NULL THEN 'd' ELSE 'u' END AS change,
        coalesce(b.log_offset, a.log_offset) AS log_offset,
        list_filter([
            if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
            if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
            if(a.region IS DISTINCT FROM b.region, 'region', NULL),
            if(a.status IS DISTINCT FROM b.status, 'status', NULL),
            if(a.total IS DISTINCT FROM b.total, 'total', NULL),
            if(a.updated_at IS DISTINCT FROM b.updated_at, 'updated_at', NULL)
        ], lambda name: name IS NOT NULL) AS differing
    FROM (FROM snapshots WHERE day = '2025-06-23') a
    FULL JOIN (FROM snapshots WHERE day = '2025-06-30') b USING (id)
)
SELECT
    id, change AS op, customer_id, status, total, region, created_at, updated_at,
    if(change = 'u', differing, []) AS changed_columns
FROM compared JOIN order_versions USING (id, log_offset)
WHERE change <> 'u' OR len(differing) > 0
