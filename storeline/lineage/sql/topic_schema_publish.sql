-- uses: table_copies
WITH listed AS (
    SELECT
        dataset_urn, unnest(names) AS field, generate_subscripts(names, 1) AS position,
        unnest([f.type FOR f IN fields IF f.name IS NOT NULL] || ['text', 'bigint', 'text']) AS type
    FROM table_copies
    WHERE feed = 'cdc' AND copy_no = 2
)
SELECT
    dataset_urn AS topic_urn, position::INTEGER AS position, field,
    CASE
        WHEN type IN ('bigint', 'integer', 'smallint', 'double precision') THEN 'Number'
        WHEN type = 'boolean' THEN 'Boolean'
        ELSE 'String'
    END AS field_type,
    starts_with(field, '__') AS nullable, coalesce(type, 'unknown') AS native_type
FROM listed
