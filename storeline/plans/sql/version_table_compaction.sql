-- uses: newest_products
SELECT
    id, sku, name, category, price, inventory, created_at, updated_at, version_ms, log_offset,
    deleted
FROM newest_products
