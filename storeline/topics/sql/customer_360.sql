-- uses: shop_rows
WITH orders_with_items AS (
    SELECT
        o.user_id, o.amount,
        (
            SELECT sum(quantity) FROM shop_rows i
            WHERE i.table_name = 'order_items' AND i.order_id = o.order_id
        ) AS items
    FROM shop_rows o
    WHERE o.table_name = 'orders'
)
SELECT
    u.user_id, first_name, last_name, email, country, is_active, count(o.user_id) AS total_orders,
    coalesce(sum(o.amount), 0) AS total_spent,
    round((total_spent * 1000)::HUGEINT // nullif(total_orders, 0) * 0.001, 2)::DECIMAL(12, 2)
        AS avg_order_value,
    coalesce(sum(items), 0)::BIGINT AS total_items
FROM shop_rows u LEFT JOIN orders_with_items o ON o.user_id = u.user_id
WHERE u.table_name = 'users'
GROUP BY 1, 2, 3, 4, 5, 6
