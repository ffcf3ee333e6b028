-- uses: customer_versions, product_versions, order_versions, order_item_versions
WITH versions AS (
    SELECT DISTINCT 'customers' AS table_name, t.*, [s.created_at, s.updated_at] AS texts
    FROM customer_versions t JOIN customer_changes s USING (log_offset)
    UNION ALL BY NAME
    SELECT DISTINCT 'products' AS table_name, t.*, [s.price, s.created_at, s.updated_at] AS texts
    FROM product_versions t JOIN product_changes s USING (log_offset)
    UNION ALL BY NAME
    SELECT DISTINCT 'orders' AS table_name, t.*, [s.total, s.created_at, s.updated_at] AS texts
    FROM order_versions t JOIN order_changes s USING (log_offset)
    UNION ALL BY NAME
    SELECT DISTINCT 'order_items' AS table_name, t.*, [s.unit_price] AS texts
    FROM order_item_versions t JOIN order_item_changes s USING (log_offset)
)
SELECT
    table_name, log_offset, id, op, epoch_ms(version_ms) AS version_at, deleted,
    coalesce(total, price, unit_price) AS amount, created_at, updated_at,
    (list_count(texts) - list_count([amount]) - list_count([created_at, updated_at]))::INTEGER
        AS bad_values
FROM versions
