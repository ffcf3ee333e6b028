-- uses: newest_orders, newest_customers, customer_versions
SELECT
    o.id AS order_id, o.customer_id, o.created_at, o.region AS order_region,
    v.region AS region_then, c.region AS region_now
FROM newest_orders o
JOIN customer_versions v ON v.id = o.customer_id AND epoch_ms(v.version_ms) <= o.created_at
JOIN newest_customers c ON c.id = o.customer_id
WHERE NOT o.deleted
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.version_ms DESC, v.log_offset DESC) = 1
    AND o.region IS DISTINCT FROM v.region
