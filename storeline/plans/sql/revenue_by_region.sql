-- uses: exact_order_lines
SELECT
    order_region, sum(line_total_eur)::DOUBLE AS total_revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM exact_order_lines
GROUP BY order_region
ORDER BY sum(line_total_eur) DESC NULLS LAST, order_region NULLS LAST
LIMIT 20
