-- uses: newest_orders
SELECT window_end, region, count(*) AS orders
FROM (
    SELECT *, date_trunc('minute', created_at) + to_minutes(unnest(range(7))) AS window_end
    FROM newest_orders
)
WHERE NOT deleted AND created_at > window_end - INTERVAL 5 MINUTES AND created_at <= window_end
GROUP BY ALL
