-- uses: project_platforms, listing_entries
SELECT
    project_uuid, 'Project' AS subtype, project_uuid AS container_id, name, NULL AS parent_id,
    'https://bi.example/projects/' || project_uuid AS url, warehouse_type, platform,
    platform_fallback
FROM project_platforms
UNION ALL
SELECT
    project_uuid, 'Folder', uuid, s.name, project_uuid,
    'https://bi.example/projects/' || project_uuid || '/spaces/' || uuid, warehouse_type, platform,
    platform_fallback
FROM project_platforms JOIN listing_entries s USING (project_uuid)
WHERE is_newest AND entity_type = 'space'
