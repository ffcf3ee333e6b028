-- uses: last_day_orders
SELECT date_trunc('minute', created_at) AS bucket_at, count(*) AS orders, sum(total) AS revenue_eur
FROM last_day_orders
GROUP BY ALL
ORDER BY bucket_at
