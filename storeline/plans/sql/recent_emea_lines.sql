-- uses: newest_orders, newest_order_items, newest_products
SELECT o.id AS order_id, p.name AS product, p.category, l.quantity, l.unit_price
FROM newest_orders o
JOIN newest_order_items l ON l.order_id = o.id
JOIN newest_products p ON p.id = l.product_id
WHERE NOT o.deleted AND o.created_at >= '2025-05-31 15:00:00' AND starts_with(o.region, 'EMEA')
