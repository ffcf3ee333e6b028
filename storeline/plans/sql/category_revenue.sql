-- uses: recent_emea_lines
SELECT
    category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
    sum(quantity * unit_price) AS revenue_eur
FROM recent_emea_lines
GROUP BY ALL
