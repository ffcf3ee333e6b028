-- uses: last_day_orders
WITH classified AS (
    SELECT *,
        CASE
            WHEN starts_with(region, 'EMEA') THEN 'EMEA'
            WHEN region IN ('AMER', 'APAC') THEN region
            ELSE 'OTHER'
        END AS class
    FROM last_day_orders
)
SELECT
    coalesce(class, 'ALL') AS macro_region, count(*) AS orders,
    count(DISTINCT [region]) AS region_count, coalesce(sum(total), 0) AS revenue_eur,
    floor(coalesce(sum(total), 0) + 0.5)::BIGINT AS revenue_rounded
FROM classified
GROUP BY ROLLUP (class)
