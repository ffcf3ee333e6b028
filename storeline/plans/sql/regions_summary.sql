-- uses: last_day_orders
SELECT
    region, count(*) AS orders, sum(total) AS revenue_eur,
    count(DISTINCT customer_id) AS unique_customers,
    round((sum(total) * 1000)::HUGEINT // count(total) * 0.001, 2)::DECIMAL(12, 2)
        AS avg_order_value
FROM last_day_orders
GROUP BY ALL
ORDER BY orders DESC, region NULLS LAST
