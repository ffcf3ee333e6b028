-- Each order version with every campaign that covers it; precedence 1 gets the credit.
-- uses: order_versions
SELECT
    o.log_offset, c.*,
    row_number() OVER (PARTITION BY o.log_offset ORDER BY c.start_date DESC, c.id) AS precedence
FROM order_versions o
JOIN campaigns c ON o.created_at::DATE BETWEEN c.start_date AND c.end_date
WHERE CASE c.region
    WHEN 'GLOBAL' THEN split_part(o.region, '-', 1) IN ('EMEA', 'AMER', 'APAC', 'LATAM')
    ELSE o.region IS NOT NULL AND split_part(o.region, '-', 1) = c.region
END
