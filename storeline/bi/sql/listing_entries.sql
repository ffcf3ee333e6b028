-- uses: judged_answers
SELECT
    crawl_no, is_newest, project_uuid, rtrim(endpoint, 's') AS entity_type,
    entry ->> 'uuid' AS uuid,
    entry ->> 'name' AS name, nullif(entry ->> 'spaceUuid', '') AS space_uuid, entry
FROM (
    SELECT *, unnest(results -> '$[*]') AS entry,
        generate_subscripts(results -> '$[*]', 1) AS position
    FROM judged_answers
    WHERE endpoint IN ('spaces', 'charts', 'dashboards')
)
WHERE uuid IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY crawl_no, project_uuid, endpoint, uuid)
