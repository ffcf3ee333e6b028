WITH records AS (
    SELECT 'customers' AS table_name, id, log_offset, __op, __source_ts_ms FROM customer_changes
    UNION ALL SELECT 'products', id, log_offset, __op, __source_ts_ms FROM product_changes
    UNION ALL SELECT 'orders', id, log_offset, __op, __source_ts_ms FROM order_changes
    UNION ALL SELECT 'order_items', id, log_offset, __op, __source_ts_ms FROM order_item_changes
), judged AS (
    SELECT *,
        max(__source_ts_ms) OVER (PARTITION BY table_name, id ORDER BY log_offset) > __source_ts_ms
            AS late
    FROM records
)
SELECT
    table_name, __op AS op, count(*) AS records, count(DISTINCT log_offset) AS changes,
    count(DISTINCT id) AS distinct_ids, count(DISTINCT log_offset) FILTER (late) AS late_changes,
    epoch_ms(min(__source_ts_ms)) AS first_commit_at,
    epoch_ms(max(__source_ts_ms)) AS last_commit_at
FROM judged
GROUP BY ALL
