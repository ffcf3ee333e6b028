-- uses: live_orders
SELECT
    (row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id DESC))::INTEGER AS position, *
FROM live_orders
