-- uses: order_versions
SELECT * FROM order_versions
WHERE log_offset IN (
    SELECT last_offset
    FROM (SELECT * EXCLUDE log_offset, max(log_offset) AS last_offset
        FROM order_changes GROUP BY ALL)
)
