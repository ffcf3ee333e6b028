-- uses: distinct_order_versions
WITH steps AS (
    SELECT
        id, lag(status) OVER (PARTITION BY id ORDER BY version_ms, log_offset) AS from_status,
        status AS to_status
    FROM distinct_order_versions
    WHERE status IS NOT NULL AND NOT deleted
)
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS orders,
    [from_status, to_status]
        IN (['pending', 'processing'], ['processing', 'shipped'], ['shipped', 'delivered'])
        AS regular,
    from_status IN ('delivered', 'cancelled') AS leaves_terminal
FROM steps
WHERE from_status <> to_status
GROUP BY 1, 2
