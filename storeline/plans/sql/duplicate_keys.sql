-- uses: newest_customers, newest_products
WITH holders (key_name, key_value, id) AS (
    SELECT 'customers.email', email, id FROM newest_customers WHERE NOT deleted
    UNION ALL SELECT 'products.sku', sku, id FROM newest_products WHERE NOT deleted
    UNION ALL SELECT 'campaigns.name', name, id FROM campaigns
)
SELECT key_name, key_value, count(*) AS id_count, min(id) AS first_id, max(id) AS last_id
FROM holders
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
