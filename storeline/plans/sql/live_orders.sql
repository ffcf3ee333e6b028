-- uses: newest_orders, newest_customers
SELECT o.id AS order_id, o.region, o.status, o.total, o.created_at, c.name AS customer_name, country
FROM newest_orders o
LEFT JOIN newest_customers c ON c.id = o.customer_id
WHERE NOT o.deleted
ORDER BY o.created_at DESC NULLS LAST, o.id DESC
LIMIT 25
