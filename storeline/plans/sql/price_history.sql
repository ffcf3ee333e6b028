-- uses: distinct_product_versions
WITH steps AS (
    SELECT *, lag(price) OVER (PARTITION BY id ORDER BY version_ms, log_offset) AS previous_price
    FROM distinct_product_versions
    WHERE price IS NOT NULL AND NOT deleted
    QUALIFY price IS DISTINCT FROM previous_price
)
SELECT
    id AS product_id, (row_number() OVER w)::INTEGER AS step_no,
    epoch_ms(version_ms) AS valid_from, epoch_ms(lead(version_ms) OVER w) AS valid_to,
    price, previous_price,
    round(
        ((price - previous_price) * 100)::BIGINT * 100000
            // nullif((previous_price * 100)::BIGINT, 0) * 0.00001,
        4
    )::DECIMAL(18, 4) AS change_ratio
FROM steps
WINDOW w AS (PARTITION BY id ORDER BY version_ms, log_offset)
