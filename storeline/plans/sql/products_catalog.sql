-- uses: newest_products, newest_order_items
SELECT
    p.id AS product_id, p.sku AS product_sku, p.name AS product_name,
    p.category AS product_category, p.price::DOUBLE AS list_price_eur,
    p.inventory AS inventory_units, coalesce(sum(l.quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(l.quantity * l.unit_price), 0)::DOUBLE AS gross_revenue_eur,
    count(l.id) AS line_count
FROM newest_products p
LEFT JOIN newest_order_items l ON l.product_id = p.id AND NOT l.deleted
WHERE NOT p.deleted
GROUP BY ALL
