-- uses: newest_results
SELECT
    project_uuid, results ->> 'name' AS name,
    results ->> '$.warehouseConnection.type' AS warehouse_type,
    if(
        warehouse_type IN (
            'clickhouse', 'postgres', 'redshift', 'snowflake', 'bigquery', 'databricks', 'trino',
            'duckdb'
        ),
        warehouse_type,
        'bi'
    ) AS platform,
    platform = 'bi' AND coalesce(warehouse_type, '') <> '' AS platform_fallback
FROM newest_results
WHERE endpoint = 'project'
