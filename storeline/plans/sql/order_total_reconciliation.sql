-- uses: newest_orders, newest_order_items
WITH sums AS (
    SELECT
        o.id AS order_id, o.total, coalesce(sum(l.quantity * l.unit_price), 0) AS lines_total,
        count(l.id) AS line_count, bool_or(l.quantity IS NULL OR l.unit_price IS NULL) AS bad
    FROM newest_orders o
    LEFT JOIN newest_order_items l ON l.order_id = o.id AND NOT l.deleted
    WHERE NOT o.deleted
    GROUP BY ALL
)
SELECT
    order_id,
    CASE
        WHEN total IS NULL THEN 'no_total'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN bad THEN 'bad_line'
        WHEN total <> lines_total THEN 'mismatch'
    END AS problem,
    total, lines_total, total - lines_total AS difference, line_count
FROM sums
WHERE problem IS NOT NULL
