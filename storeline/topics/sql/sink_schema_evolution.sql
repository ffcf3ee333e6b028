-- uses: record_schemas
WITH counted AS (
    SELECT *, min(log_offset) OVER w AS topic_first, max(log_offset) OVER w AS topic_last
    FROM record_schemas
    WHERE (sent ->> 'type') = 'struct'
    WINDOW w AS (PARTITION BY topic)
), mentions AS (
    SELECT
        topic, log_offset, topic_first, topic_last, unnest(row_fields) AS f,
        generate_subscripts(row_fields, 1) AS position
    FROM counted
)
SELECT
    topic, f ->> 'field' AS field, first(f ->> 'type' ORDER BY log_offset, position) AS wire_type,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(DISTINCT log_offset) AS records, first_offset > min(topic_first) AS added_later,
    last_offset < max(topic_last) AS missing_now
FROM mentions
GROUP BY 1, 2
