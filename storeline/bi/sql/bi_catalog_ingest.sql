-- uses: project_platforms, scoped_listings, content_details
SELECT project_uuid, 'project' AS entity_type, project_uuid AS entity_id, name, NULL AS parent_id
FROM project_platforms
WHERE regexp_matches(name, '(?i)^sandbox') IS NOT TRUE
UNION ALL
SELECT project_uuid, entity_type, uuid, name, project_uuid
FROM scoped_listings
WHERE entity_type = 'space' AND NOT filtered
UNION ALL
SELECT l.project_uuid, l.entity_type, l.uuid, d.name, s.uuid
FROM scoped_listings l
JOIN content_details d
    ON d.project_uuid = l.project_uuid AND d.endpoint = l.entity_type AND d.object_key = l.uuid
LEFT JOIN scoped_listings s
    ON s.entity_type = 'space' AND NOT s.filtered AND s.project_uuid = l.project_uuid
    AND s.uuid = (d.results ->> 'spaceUuid')
WHERE NOT l.filtered
