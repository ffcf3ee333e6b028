-- uses: shop_changes
SELECT * FROM shop_changes
WHERE row_key IS NOT NULL
QUALIFY op <> 'd' AND row_number()
    OVER (PARTITION BY table_name, row_key ORDER BY version_ms DESC, log_offset DESC) = 1
