-- uses: newest_customers, newest_products, newest_orders, newest_order_items
WITH mandatory (table_name, column_name) AS (
    SELECT 'customers', unnest(['email', 'name', 'region', 'country', 'created_at', 'updated_at'])
    UNION ALL
    SELECT 'products',
        unnest(['sku', 'name', 'category', 'price', 'inventory', 'created_at', 'updated_at'])
    UNION ALL
    SELECT 'orders',
        unnest(['customer_id', 'status', 'total', 'region', 'created_at', 'updated_at'])
    UNION ALL
    SELECT 'order_items', unnest(['order_id', 'product_id', 'quantity', 'unit_price'])
), live (table_name, id, sent, typed) AS (
    SELECT 'customers', t.id, to_json(s), to_json(t)
    FROM newest_customers t JOIN customer_changes s USING (log_offset) WHERE NOT deleted
    UNION
    SELECT 'products', t.id, to_json(s), to_json(t)
    FROM newest_products t JOIN product_changes s USING (log_offset) WHERE NOT deleted
    UNION
    SELECT 'orders', t.id, to_json(s), to_json(t)
    FROM newest_orders t JOIN order_changes s USING (log_offset) WHERE NOT deleted
    UNION
    SELECT 'order_items', t.id, to_json(s), to_json(t)
    FROM newest_order_items t JOIN order_item_changes s USING (log_offset) WHERE NOT deleted
), cells AS (
    SELECT
        table_name, column_name, id, sent ->> column_name AS value,
        id IS NOT NULL AND value IS NULL AS missing,
        value IS NOT NULL AND (
            (typed ->> column_name) IS NULL
            OR column_name = 'status'
                AND value NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
        ) AS invalid
    FROM mandatory LEFT JOIN live USING (table_name)
)
SELECT
    table_name, column_name, count(id) AS live_rows, count(*) FILTER (missing) AS null_values,
    count(*) FILTER (invalid) AS invalid_values, min(id) FILTER (missing OR invalid) AS first_bad_id
FROM cells
GROUP BY ALL
