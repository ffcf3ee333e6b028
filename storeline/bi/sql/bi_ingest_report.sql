-- uses: judged_answers, newest_results, project_platforms, scoped_listings, content_details
-- uses: bi_catalog_ingest
WITH explores AS (
    SELECT DISTINCT c.project_uuid, c.explore, x.object_key IS NOT NULL AS resolved
    FROM bi_catalog_ingest e
    JOIN content_details c
        ON c.project_uuid = e.project_uuid AND c.object_key = entity_id AND c.endpoint = entity_type
    LEFT JOIN newest_results x
        ON x.endpoint = 'explore' AND x.project_uuid = c.project_uuid AND x.object_key = c.explore
    WHERE entity_type = 'chart' AND c.explore IS NOT NULL
)
SELECT
    (SELECT count(*) FROM judged_answers WHERE is_newest AND endpoint = 'project')
        AS projects_scanned,
    (SELECT count(*) FROM project_platforms WHERE regexp_matches(name, '(?i)^sandbox'))
        AS projects_filtered,
    count(*) FILTER (entity_type = 'space') AS spaces_scanned,
    count(*) FILTER (entity_type = 'space' AND filtered) AS spaces_filtered,
    count(*) FILTER (entity_type = 'chart') AS charts_scanned,
    count(*) FILTER (entity_type = 'chart' AND filtered) AS charts_filtered,
    count(*) FILTER (entity_type = 'dashboard') AS dashboards_scanned,
    count(*) FILTER (entity_type = 'dashboard' AND filtered) AS dashboards_filtered,
    (SELECT count(*) FROM explores WHERE resolved) AS explores_resolved,
    (SELECT count(*) FROM explores WHERE NOT resolved) AS explores_failed,
    array(
        SELECT DISTINCT warehouse_type FROM project_platforms
        WHERE platform_fallback AND project_uuid IN (SELECT project_uuid FROM bi_catalog_ingest)
        ORDER BY 1
    ) AS platform_fallbacks
FROM scoped_listings
