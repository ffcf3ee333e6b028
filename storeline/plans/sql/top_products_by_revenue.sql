-- uses: recent_emea_lines
SELECT
    product, category, sum(quantity)::BIGINT AS units_sold,
    sum(quantity * unit_price) AS revenue_eur
FROM recent_emea_lines
GROUP BY ALL
ORDER BY revenue_eur DESC NULLS LAST, product NULLS LAST, category NULLS LAST
LIMIT 10
