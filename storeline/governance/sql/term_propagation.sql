-- uses: current_fields, column_distances
WITH owned AS (
    SELECT [entity_urn, name] AS origin, unnest(list_distinct(terms)) AS term
    FROM current_fields
    WHERE aspect = 'editableSchemaMetadata'
), held AS (
    SELECT origin AS target, term, 0 AS hops, origin FROM owned
    UNION ALL
    SELECT target, term, hops, origin FROM owned JOIN column_distances ON source = origin AND pure
)
SELECT
    target[1] AS dataset_urn, target[2] AS field, term, hops, origin[1] AS origin_urn,
    origin[2] AS origin_field
FROM held
QUALIFY row_number() OVER (PARTITION BY target, term ORDER BY hops, origin) = 1
