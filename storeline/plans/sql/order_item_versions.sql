SELECT
    log_offset, id, order_id, product_id, quantity,
    CASE WHEN regexp_full_match(unit_price, '-?\d+(\.\d\d?)?')
        THEN try_cast(unit_price AS DECIMAL(10, 2)) END AS unit_price,
    __op AS op, __source_ts_ms AS version_ms, __deleted <> 'false' AS deleted
FROM (SELECT DISTINCT * FROM order_item_changes)
