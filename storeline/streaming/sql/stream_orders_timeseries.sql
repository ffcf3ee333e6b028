-- uses: newest_orders
SELECT date_trunc('minute', created_at) AS bucket_at, count(*) AS orders, sum(total) AS revenue_eur
FROM newest_orders
WHERE NOT deleted AND created_at IS NOT NULL
GROUP BY ALL
