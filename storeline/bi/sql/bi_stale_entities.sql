-- uses: judged_answers, listing_entries
WITH projects AS (
    SELECT crawl_no, project_uuid, results ->> 'name' AS name
    FROM judged_answers
    WHERE endpoint = 'project' AND verdict = 'ok'
), listed AS (
    SELECT * FROM listing_entries SEMI JOIN projects USING (crawl_no, project_uuid)
), emitted (crawl_no, project_uuid, entity_type, entity_id, last_name) AS (
    SELECT crawl_no, project_uuid, 'project', project_uuid, name FROM projects
    UNION ALL
    SELECT crawl_no, project_uuid, entity_type, uuid, name FROM listed WHERE entity_type = 'space'
    UNION ALL
    SELECT crawl_no, project_uuid, entity_type, uuid, results ->> 'name'
    FROM listed l JOIN judged_answers USING (crawl_no, project_uuid)
    WHERE endpoint = entity_type AND object_key = uuid AND verdict = 'ok' AND (
        space_uuid IS NULL OR (l.crawl_no, l.project_uuid, l.space_uuid) IN (
            SELECT (s.crawl_no, s.project_uuid, s.uuid) FROM listed s WHERE s.entity_type = 'space'
        )
    )
), crawls AS (
    SELECT list(DISTINCT crawl_no ORDER BY crawl_no DESC) AS numbers FROM bi_responses
)
SELECT * EXCLUDE crawl_no
FROM (FROM emitted WHERE crawl_no = (SELECT numbers[2] FROM crawls))
ANTI JOIN (FROM emitted WHERE crawl_no = (SELECT numbers[1] FROM crawls))
    USING (project_uuid, entity_type, entity_id)
