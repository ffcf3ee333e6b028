SELECT
    log_offset, id, email, name, region, country,
    CASE
        WHEN regexp_full_match(COLUMNS('.*_at$'), '\d{10}')
            THEN make_timestamp(try_cast(COLUMNS('.*_at$') AS BIGINT) * 1000000)
        WHEN regexp_full_match(COLUMNS('.*_at$'), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(COLUMNS('.*_at$') AS TIMESTAMP)
        WHEN regexp_full_match(
            COLUMNS('.*_at$'), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN make_timestamp(epoch_us(try_cast(COLUMNS('.*_at$') AS TIMESTAMPTZ)))
    END AS "\0",
    __op AS op, __source_ts_ms AS version_ms, __deleted <> 'false' AS deleted
FROM (SELECT DISTINCT * FROM customer_changes)
