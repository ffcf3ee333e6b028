-- uses: product_versions
SELECT * FROM product_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_ms DESC, log_offset DESC) = 1
