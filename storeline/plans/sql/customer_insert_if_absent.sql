WITH existing AS (
    SELECT * FROM customer_changes
    WHERE __op = 'r'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset) = 1
), added AS (
    SELECT * FROM customer_changes c
    WHERE __op = 'c' AND email IS NOT NULL AND NOT EXISTS (FROM existing e WHERE e.email = c.email)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY log_offset) = 1
)
SELECT log_offset, id, email, name, region, country, __op = 'c' AS inserted
FROM (FROM existing UNION ALL FROM added)
