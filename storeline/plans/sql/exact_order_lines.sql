-- uses: newest_order_items, newest_orders, newest_products, newest_customers
SELECT
    l.id AS order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price AS unit_price_eur,
    l.unit_price::DECIMAL(20, 2) * l.quantity AS line_total_eur,
    o.customer_id, o.status AS order_status, o.region AS order_region, o.total AS order_total_eur,
    o.created_at AS order_created_at, o.created_at::DATE AS order_created_date,
    p.sku AS product_sku, p.name AS product_name, p.category AS product_category,
    p.price AS product_list_price_eur,
    c.email AS customer_email, c.name AS customer_name, c.region AS customer_region,
    c.country AS customer_country
FROM newest_order_items l
LEFT JOIN newest_orders o ON o.id = l.order_id AND NOT o.deleted
LEFT JOIN newest_products p ON p.id = l.product_id AND NOT p.deleted
LEFT JOIN newest_customers c ON c.id = o.customer_id AND NOT c.deleted
WHERE NOT l.deleted
