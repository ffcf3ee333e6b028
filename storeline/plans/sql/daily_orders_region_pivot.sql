-- uses: exact_order_lines
SELECT
    order_created_date AS order_day,
    count(DISTINCT order_id) FILTER (order_region = 'EMEA-WEST') AS emea_west,
    count(DISTINCT order_id) FILTER (order_region = 'EMEA-NORTH') AS emea_north,
    count(DISTINCT order_id) FILTER (order_region = 'EMEA-SOUTH') AS emea_south,
    count(DISTINCT order_id) FILTER (order_region = 'EMEA-EAST') AS emea_east,
    count(DISTINCT order_id) FILTER (order_region = 'EMEA-GULF') AS emea_gulf,
    count(DISTINCT order_id) FILTER (order_region = 'AMER') AS amer,
    count(DISTINCT order_id) FILTER (order_region = 'APAC') AS apac,
    count(DISTINCT order_id)
        - (emea_west + emea_north + emea_south + emea_east + emea_gulf + amer + apac)
        AS other_regions
FROM exact_order_lines
GROUP BY 1
