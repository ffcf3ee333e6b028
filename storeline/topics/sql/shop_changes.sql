-- The changes of all five shop tables, with the members that reports use.
-- uses: classified_records
WITH images AS (
    SELECT
        topic[18:] AS table_name, log_offset, op, version_ms, image,
        image -> if(table_name = 'orders', 'total_amount', 'unit_price') AS money,
        hex(try(from_base64(if(json_type(money) = 'VARCHAR', money ->> '$', NULL)))) AS digits
    FROM classified_records
    WHERE kind = 'change'
        AND topic SIMILAR TO 'ecommerce\.public\.(users|products|orders|order_items|shipments)'
), by_type AS (
    -- Numbers and flags count only if they were sent as such.
    SELECT *,
        to_json(map_from_entries([
            (name, image -> name) FOR name IN json_keys(image)
            IF json_type(image -> name) IN ('BIGINT', 'UBIGINT')
        ])) AS integers,
        to_json(map_from_entries([
            (name, image -> name) FOR name IN json_keys(image)
            IF json_type(image -> name) = 'BOOLEAN'
        ])) AS flags
    FROM images
), members AS (
    SELECT *,
        unnest(json_transform(integers, '{
            "user_id": "BIGINT", "product_id": "BIGINT", "order_id": "BIGINT", "item_id": "BIGINT",
            "shipment_id": "BIGINT", "quantity": "INTEGER", "created_at": "BIGINT",
            "shipped_at": "BIGINT", "delivered_at": "BIGINT"
        }')),
        unnest(json_transform(flags, '{"is_active": "BOOLEAN", "gift": "BOOLEAN"}')),
        unnest(json_transform(image, '{
            "first_name": "TEXT", "last_name": "TEXT", "email": "TEXT", "country": "TEXT",
            "sku": "TEXT", "name": "TEXT", "category": "TEXT", "brand": "TEXT", "currency": "TEXT",
            "status": "TEXT", "shipping_country": "TEXT", "channel": "TEXT", "carrier": "TEXT",
            "tracking_number": "TEXT"
        }'))
    FROM by_type
)
SELECT
    * REPLACE (
        make_timestamp(created_at) AS created_at,
        make_timestamp(shipped_at) AS shipped_at,
        make_timestamp(delivered_at) AS delivered_at
    ),
    CASE table_name
        WHEN 'users' THEN user_id
        WHEN 'products' THEN product_id
        WHEN 'orders' THEN order_id
        WHEN 'order_items' THEN item_id
        ELSE shipment_id
    END AS row_key,
    try_cast(
        try(('0x' || digits)::UBIGINT - if(digits >= '8', 1::HUGEINT << 4 * len(digits), 0)) * 0.01
        AS DECIMAL(12, 2)
    ) AS amount
FROM members
