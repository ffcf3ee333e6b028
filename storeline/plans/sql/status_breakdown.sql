-- uses: last_day_orders
SELECT status, count(*) AS orders FROM last_day_orders GROUP BY ALL
