-- uses: content_details
SELECT
    project_uuid, object_key AS dashboard_uuid, name, description, updated_at,
    coalesce(len([t FOR t IN json_type(results, '$.tiles[*]') IF t = 'OBJECT']), 0)::INTEGER
        AS tile_count,
    format('https://bi.example/projects/{}/dashboards/{}/view', project_uuid, object_key) AS url,
    owner_urn, owner_name
FROM content_details
WHERE endpoint = 'dashboard'
