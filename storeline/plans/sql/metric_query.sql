-- uses: exact_order_lines
SELECT
    customer_country AS orders_enriched_customer_country,
    product_category AS orders_enriched_product_category,
    count(DISTINCT order_id) AS orders_enriched_order_count,
    count(DISTINCT customer_id) AS orders_enriched_unique_customers,
    sum(quantity)::BIGINT AS orders_enriched_units_sold,
    sum(line_total_eur)::DOUBLE AS orders_enriched_total_revenue,
    sum(line_total_eur)::DOUBLE / count(DISTINCT order_id) AS orders_enriched_average_order_value
FROM exact_order_lines
WHERE order_status IN ('shipped', 'delivered')
GROUP BY 1, 2
ORDER BY sum(line_total_eur) DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST
LIMIT 500
