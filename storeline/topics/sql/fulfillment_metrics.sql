-- uses: shop_rows
SELECT
    o.order_id, o.status AS order_status, o.shipping_country, s.carrier, s.tracking_number,
    s.shipped_at, s.delivered_at,
    (s.delivered_at::DATE - s.shipped_at::DATE)::INTEGER AS delivery_days
FROM shop_rows o
LEFT JOIN shop_rows s ON s.table_name = 'shipments' AND s.order_id = o.order_id
WHERE o.table_name = 'orders'
