-- uses: shop_rows
SELECT
    u.country, count(DISTINCT u.user_id) AS total_customers, count(o.order_id) AS total_orders,
    coalesce(sum(o.amount), 0) AS total_revenue,
    round((total_revenue * 1000)::HUGEINT // nullif(total_orders, 0) * 0.001, 2)::DECIMAL(12, 2)
        AS avg_order_value
FROM shop_rows u LEFT JOIN shop_rows o ON o.table_name = 'orders' AND o.user_id = u.user_id
WHERE u.table_name = 'users'
GROUP BY 1
