-- uses: shop_changes
SELECT
    table_name, log_offset, row_key,
    if(table_name IN ('products', 'orders', 'order_items'), amount, NULL) AS amount,
    if(table_name IN ('orders', 'shipments'), status, NULL) AS status,
    if(table_name IN ('users', 'products', 'orders'), created_at, NULL) AS created_at,
    len(list_filter(json_type(image, '$.*'), lambda type: type <> 'NULL'))::INTEGER
        AS filled_columns
FROM shop_changes
WHERE op <> 'd'
