-- uses: chart_tables
SELECT DISTINCT project_uuid, chart_uuid, dataset_urn, table_key IS NOT NULL AS from_explore
FROM chart_tables
WHERE dataset_urn IS NOT NULL
