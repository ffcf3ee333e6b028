-- uses: bi_dashboard_chart_edges, bi_chart_dataset_edges, upstream_distances
WITH direct AS (
    SELECT project_uuid, dashboard_uuid, chart_uuid, dataset_urn
    FROM bi_dashboard_chart_edges JOIN bi_chart_dataset_edges USING (project_uuid, chart_uuid)
), reached AS (
    SELECT *, 0 AS hops FROM direct
    UNION ALL
    SELECT project_uuid, dashboard_uuid, chart_uuid, upstream_urn, hops
    FROM direct JOIN upstream_distances USING (dataset_urn)
)
SELECT
    project_uuid, dashboard_uuid, dataset_urn, min(hops) AS hops,
    count(DISTINCT chart_uuid) AS charts,
    dataset_urn NOT IN (SELECT dataset_urn FROM upstream_distances) AS is_origin
FROM reached
GROUP BY 1, 2, 3
