-- uses: content_details, newest_results, project_platforms
WITH explore_tables AS (
    SELECT project_uuid, object_key AS explore, listed.key AS table_key, listed.value AS definition
    FROM newest_results, json_each(results, '$.tables') AS listed
    WHERE endpoint = 'explore' AND json_type(results, '$.tables') = 'OBJECT'
)
SELECT
    project_uuid, object_key AS chart_uuid, results, table_key, definition,
    'urn:li:dataset:(urn:li:dataPlatform:' || coalesce(platform, 'bi') || ','
        || coalesce(nullif(definition ->> 'schema', ''), 'default') || '.'
        || coalesce(table_key, table_name) || ',PROD)' AS dataset_urn
FROM content_details
LEFT JOIN explore_tables USING (project_uuid, explore)
LEFT JOIN project_platforms USING (project_uuid)
WHERE endpoint = 'chart'
