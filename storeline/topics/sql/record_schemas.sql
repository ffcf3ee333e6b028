-- uses: classified_records
WITH schemas AS (
    SELECT DISTINCT topic, log_offset, document -> 'schema' AS sent
    FROM classified_records
    WHERE wrapped AND json_type(document, 'schema') <> 'NULL'
), opened AS (
    SELECT *,
        sent -> '$.fields[*]' AS own,
        list_filter(own, lambda f: (f ->> 'field') = 'after')[1] AS after_field,
        list_filter(own, lambda f: (f ->> 'field') = 'before')[1] AS before_field
    FROM schemas
)
SELECT
    topic, log_offset, sent,
    list_filter(
        if(
            (after_field ->> 'type') = 'struct' AND before_field IS NOT NULL,
            after_field -> '$.fields[*]',
            own
        ),
        lambda f: (f ->> 'field') IS NOT NULL
    ) AS row_fields
FROM opened
