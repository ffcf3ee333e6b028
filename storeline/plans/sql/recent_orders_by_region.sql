-- uses: newest_orders
SELECT region, count(*) AS orders
FROM newest_orders
WHERE NOT deleted AND created_at > '2025-06-30 14:55:00'
GROUP BY ALL
