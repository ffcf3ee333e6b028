-- uses: record_schemas
WITH firsts AS (
    SELECT
        topic,
        if((sent ->> 'type') = 'struct', row_fields, [json_merge_patch(sent, '{"field": "value"}')])
            AS fields
    FROM record_schemas
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY topic)
), fields AS (
    SELECT topic, position, f ->> 'field' AS field, f ->> 'type' AS type, f ->> 'name' AS name
    FROM firsts, unnest(fields) WITH ORDINALITY AS listed (f, position)
)
SELECT
    topic, position::INTEGER AS position, field,
    CASE
        WHEN name SIMILAR TO 'org\.apache\.kafka\.connect\.data\.(Decimal|Date|Time|Timestamp)'
            THEN upper(split_part(name, '.', -1))
        WHEN name = 'io.debezium.data.VariableScaleDecimal' THEN 'DECIMAL'
        WHEN type = 'float' THEN 'FLOAT32'
        WHEN type = 'double' THEN 'FLOAT64'
        WHEN type SIMILAR TO 'int(8|16|32|64)|boolean|string|bytes|array|map|struct'
            THEN upper(type)
        ELSE 'UNKNOWN'
    END AS type_label
FROM fields
