-- uses: order_versions, covered_order_versions
SELECT
    o.log_offset, o.id AS order_id, o.region, o.created_at::DATE AS order_date, o.total,
    c.id AS campaign_id, c.name AS campaign_name, c.id IS NOT NULL AS in_campaign
FROM order_versions o
LEFT JOIN covered_order_versions c ON c.log_offset = o.log_offset AND c.precedence = 1
WHERE NOT o.deleted
