-- uses: distinct_order_versions
SELECT
    id AS order_id, (row_number() OVER w)::INTEGER AS version_no, op, status, total,
    lag(status) OVER w AS previous_status, lag(total) OVER w AS previous_total,
    epoch_ms(version_ms) AS valid_from, epoch_ms(lead(version_ms) OVER w) AS valid_to,
    lead(id) OVER w IS NULL AND NOT deleted AS is_current
FROM distinct_order_versions
WINDOW w AS (PARTITION BY id ORDER BY version_ms, log_offset)
