-- uses: newest_orders, covered_order_versions
SELECT
    o.id AS order_id, c.id AS campaign_id, c.name AS campaign_name, c.channel AS campaign_channel,
    c.region AS campaign_region, c.country AS campaign_country,
    c.discount_pct::DOUBLE AS campaign_discount_pct, c.budget_eur::DOUBLE AS campaign_budget_eur,
    c.target_revenue_eur::DOUBLE AS campaign_target_revenue_eur, c.status AS campaign_status,
    c.start_date AS campaign_start_date, c.end_date AS campaign_end_date,
    c.description AS campaign_description
FROM newest_orders o
JOIN covered_order_versions c USING (log_offset)
WHERE c.precedence = 1 AND NOT o.deleted
