-- uses: newest_orders
SELECT * FROM newest_orders WHERE NOT deleted AND created_at >= '2025-06-29 15:00:00'
