WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(record_value) THEN record_value::JSON END AS document,
        coalesce(list_has_all(json_keys(document), ['schema', 'payload']), false) AS wrapped
    FROM topic_records
), opened AS (
    SELECT *, if(wrapped, document -> 'payload', document) AS payload FROM parsed
), enveloped AS (
    SELECT *,
        payload ->> 'op' AS op,
        CASE WHEN json_type(payload, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.source.ts_ms' AS BIGINT) END AS version_ms,
        if(op = 'd', payload -> 'before', payload -> 'after') AS image
    FROM opened
)
SELECT *,
    CASE
        WHEN record_value IS NULL THEN 'tombstone'
        WHEN document IS NULL THEN 'malformed'
        WHEN payload IS NULL OR json_type(payload) = 'NULL' THEN 'tombstone'
        WHEN NOT list_has_all(json_keys(payload), ['before', 'after', 'source', 'op']) THEN 'plain'
        WHEN op IN ('r', 'c', 'u', 'd') AND version_ms IS NOT NULL AND json_type(image) = 'OBJECT'
            THEN 'change'
        ELSE 'bad_envelope'
    END AS kind
FROM enveloped
