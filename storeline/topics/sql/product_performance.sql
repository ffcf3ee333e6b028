-- uses: shop_rows
SELECT
    p.product_id, p.sku, p.name, p.category, p.brand, p.amount AS unit_price,
    coalesce(sum(i.quantity), 0)::BIGINT AS total_units_sold,
    coalesce(sum(i.quantity * i.amount), 0) AS total_revenue
FROM shop_rows p
LEFT JOIN shop_rows i ON i.table_name = 'order_items' AND i.product_id = p.product_id
WHERE p.table_name = 'products'
GROUP BY ALL
