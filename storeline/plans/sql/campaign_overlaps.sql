-- uses: exact_order_lines, newest_orders, covered_order_versions
WITH claims AS (
    SELECT o.id AS order_id, string_agg(c.id, ',' ORDER BY c.id) AS ids, count(*) AS claimants
    FROM newest_orders o JOIN covered_order_versions c USING (log_offset)
    WHERE NOT o.deleted
    GROUP BY ALL
)
SELECT
    coalesce(ids, '') AS campaign_ids, coalesce(claimants, 0)::INTEGER AS campaign_count,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(line_total_eur), 0) AS revenue_eur
FROM exact_order_lines LEFT JOIN claims USING (order_id)
GROUP BY ALL
