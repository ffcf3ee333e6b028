-- uses: bi_catalog_ingest, bi_chart_nodes, bi_chart_dataset_edges, bi_chart_column_edges
-- uses: content_details, listing_entries, newest_results
WITH datasets AS (
    SELECT project_uuid, chart_uuid, list(dataset_urn ORDER BY dataset_urn) AS urns
    FROM bi_chart_dataset_edges
    GROUP BY ALL
), used AS (
    SELECT
        project_uuid, chart_uuid, list(column_name ORDER BY position) AS paths,
        list(format('urn:li:schemaField:({},{})', dataset_urn, column_name) ORDER BY position) AS fields
    FROM bi_chart_column_edges
    GROUP BY ALL
)
SELECT
    e.project_uuid, entity_id AS chart_uuid, format('urn:li:chart:(bi,{})', entity_id) AS chart_urn,
    coalesce(urns, []) AS inputs, inputs AS input_edges,
    coalesce(fields, []) AS field_urns, coalesce(paths, []) AS field_paths,
    coalesce(chart_kind, '') AS chart_kind,
    coalesce(nullif(entry ->> 'chartType', ''), d.results ->> 'chartType', '') AS source_chart_type,
    coalesce(d.results ->> 'tableName', '') AS table_name,
    coalesce(nullif(d.results ->> 'spaceName', ''), entry ->> 'spaceName', '') AS space_name,
    coalesce(nullif(d.results ->> 'slug', ''), entry ->> 'slug', '') AS slug,
    coalesce(p.results ->> 'type', '') AS project_type
FROM bi_chart_nodes n
LEFT JOIN datasets USING (project_uuid, chart_uuid)
LEFT JOIN used USING (project_uuid, chart_uuid)
JOIN bi_catalog_ingest e
    ON (e.entity_type, e.project_uuid, entity_id) = ('chart', n.project_uuid, n.chart_uuid)
JOIN content_details d
    ON (d.endpoint, d.project_uuid, d.object_key) = ('chart', n.project_uuid, n.chart_uuid)
JOIN listing_entries l
    ON is_newest AND (l.entity_type, l.project_uuid, uuid) = ('chart', n.project_uuid, n.chart_uuid)
JOIN newest_results p ON p.endpoint = 'project' AND p.project_uuid = n.project_uuid
