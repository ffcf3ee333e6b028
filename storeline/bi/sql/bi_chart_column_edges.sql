-- uses: chart_tables
WITH fields AS (
    SELECT *, unnest(ids) AS field_id, generate_subscripts(ids, 1) AS field_no
    FROM (
        SELECT *,
            (results ->> '$.metricQuery.dimensions[*]') || (results ->> '$.metricQuery.metrics[*]')
                AS ids
        FROM chart_tables
    )
), owned AS (
    SELECT *,
        field_id[len(table_key) + 2:] AS field,
        try_cast(definition -> 'dimensions' AS MAP(TEXT, JSON))[field] AS dimension,
        try_cast(definition -> 'metrics' AS MAP(TEXT, JSON))[field] AS metric
    FROM fields
    WHERE starts_with(field_id, table_key || '_')
    QUALIFY len(table_key)
        = max(len(table_key)) OVER (PARTITION BY project_uuid, chart_uuid, field_no)
), named AS (
    SELECT *,
        regexp_extract_all(
            coalesce(dimension, metric) ->> 'sql',
            '\$\{\s*TABLE\s*\}\s*\.\s*("[\pL\pN_]+"|`[\pL\pN_]+`|[\pL\pN_]+)',
            1
        ) AS found,
        if(len(found) > 0, [trim(name, '"`') FOR name IN found], [dimension ->> 'name']) AS names
    FROM owned
), firsts AS (
    SELECT * FROM (
        SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
        FROM named
    )
    WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_uuid, chart_uuid, dataset_urn, column_name ORDER BY field_no, column_no
    ) = 1
)
SELECT
    project_uuid, chart_uuid, dataset_urn, column_name, field_id,
    (row_number() OVER (PARTITION BY project_uuid, chart_uuid ORDER BY field_no,
        column_no))::INTEGER
        AS position
FROM firsts
