-- uses: newest_customers, newest_products, newest_orders, newest_order_items
WITH links AS (
    SELECT 'orders.customer_id' AS reference, c.id AS child_id, c.customer_id AS parent_id,
        p.deleted
    FROM newest_orders c LEFT JOIN newest_customers p ON p.id = c.customer_id
    WHERE NOT c.deleted
    UNION ALL
    SELECT 'order_items.order_id', c.id, c.order_id, p.deleted
    FROM newest_order_items c LEFT JOIN newest_orders p ON p.id = c.order_id
    WHERE NOT c.deleted
    UNION ALL
    SELECT 'order_items.product_id', c.id, c.product_id, p.deleted
    FROM newest_order_items c LEFT JOIN newest_products p ON p.id = c.product_id
    WHERE NOT c.deleted
)
SELECT
    * EXCLUDE deleted,
    CASE WHEN parent_id IS NULL THEN 'null_reference' WHEN deleted THEN 'deleted' ELSE 'missing' END
        AS reason
FROM links
WHERE deleted IS NOT FALSE
