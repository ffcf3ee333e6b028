-- uses: newest_orders
SELECT id, customer_id, status, total, region, created_at, updated_at, version_ms, log_offset
FROM newest_orders
WHERE NOT deleted
