-- uses: exact_order_lines, order_campaigns
SELECT
    order_created_date AS order_date, campaign_id, product_category, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
    sum(line_total_eur)::DOUBLE AS total_revenue
FROM exact_order_lines LEFT JOIN order_campaigns USING (order_id)
GROUP BY ALL
