-- uses: content_details
WITH tiles AS (
    SELECT *, unnest(listed) AS tile, generate_subscripts(listed, 1) AS position
    FROM (
        SELECT *, [t FOR t IN json_extract(results, '$.tiles[*]') IF json_type(t) = 'OBJECT'] listed
        FROM content_details
        WHERE endpoint = 'dashboard'
    )
), shown AS (
    SELECT
        project_uuid, object_key AS dashboard_uuid,
        tile ->> '$.properties.savedChartUuid' AS chart_uuid, count(*)::INTEGER AS tiles,
        min(position)::INTEGER AS first_tile, owner_urn
    FROM tiles
    WHERE (tile ->> 'type') = 'saved_chart' AND chart_uuid <> ''
    GROUP BY ALL
)
SELECT
    * EXCLUDE owner_urn,
    EXISTS (
        FROM content_details c
        WHERE endpoint = 'chart' AND c.project_uuid = shown.project_uuid AND object_key = chart_uuid
    ) AS chart_known,
    owner_urn
FROM shown
