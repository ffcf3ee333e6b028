-- uses: table_copies, feed_lineage_publish, catalog_column_edges
-- uses: bi_chart_column_edges, bi_dashboard_chart_edges
WITH RECURSIVE sources AS (
    SELECT schema_name, table_name, unnest(names) AS field, dataset_urn
    FROM table_copies
    WHERE copy_no = 1
), edges AS (
    SELECT upstream_urn, upstream_field, downstream_urn, downstream_field FROM catalog_column_edges
    UNION
    SELECT upstream_urn, field, downstream_urn, field FROM feed_lineage_publish
), walk (source, urn, col, hops) USING KEY (source, urn, col) AS (
    SELECT DISTINCT {'s': schema_name, 't': table_name, 'f': field}, dataset_urn, field, 0
    FROM sources
    UNION
    SELECT DISTINCT w.source, downstream_urn, downstream_field, w.hops + 1
    FROM walk w
    JOIN edges ON upstream_urn = w.urn AND upstream_field = w.col
    ANTI JOIN recurring.walk seen
        ON seen.source = w.source AND seen.urn = downstream_urn AND seen.col = downstream_field
), charts AS (
    SELECT source, project_uuid, chart_uuid, min(hops) AS hops, count(*) AS reached
    FROM walk
    JOIN bi_chart_column_edges ON dataset_urn = urn AND column_name = col
    GROUP BY ALL
), shown AS (
    SELECT project_uuid, chart_uuid, list_sort(list(DISTINCT dashboard_uuid)) AS dashboards
    FROM bi_dashboard_chart_edges
    GROUP BY ALL
)
SELECT DISTINCT
    schema_name, table_name, field, project_uuid, chart_uuid, hops,
    coalesce(reached, 0)::INT AS chart_columns, coalesce(dashboards, []) AS dashboard_uuids
FROM sources
LEFT JOIN charts ON source.s = schema_name AND source.t = table_name AND source.f = field
LEFT JOIN shown USING (project_uuid, chart_uuid)
