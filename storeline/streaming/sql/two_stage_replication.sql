-- uses: staging_sink_replication
WITH measured AS (
    SELECT
        table_name, count(log_offset) AS row_count, count(DISTINCT row_key) AS distinct_keys,
        sum(amount) AS amount_sum
    FROM (SELECT unnest(['users', 'products', 'orders', 'order_items', 'shipments']) AS table_name)
    LEFT JOIN staging_sink_replication USING (table_name)
    GROUP BY ALL
)
SELECT unnest(['analytics_staging', 'search_index', 'warehouse']) AS database_name, * FROM measured
