-- uses: shop_changes
SELECT DISTINCT
    log_offset, order_id, user_id, amount AS total_amount, currency, status, shipping_country,
    created_at, channel, gift, op AS __op, version_ms AS __source_ts_ms,
    (op = 'd')::TEXT AS __deleted
FROM shop_changes
WHERE table_name = 'orders'
