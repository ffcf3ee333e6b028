-- uses: product_versions
SELECT * FROM product_versions
WHERE log_offset IN (
    SELECT last_offset
    FROM (
        SELECT * EXCLUDE log_offset, max(log_offset) AS last_offset
        FROM product_changes GROUP BY ALL
    )
)
