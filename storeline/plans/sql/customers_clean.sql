-- uses: newest_customers, newest_orders
SELECT
    c.id AS customer_id, c.email AS customer_email, c.name AS customer_name,
    c.region AS customer_region, c.country AS customer_country,
    c.created_at AS account_created_at, c.created_at::DATE AS account_created_date,
    count(o.id) AS lifetime_orders, coalesce(sum(o.total), 0)::DOUBLE AS lifetime_revenue_eur,
    min(o.created_at) AS first_order_at, max(o.created_at) AS latest_order_at,
    (count(o.id) > 0)::INTEGER AS has_ordered
FROM newest_customers c
LEFT JOIN newest_orders o ON o.customer_id = c.id AND NOT o.deleted
WHERE NOT c.deleted
GROUP BY ALL
