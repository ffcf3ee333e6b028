-- The listing entries of the allowed projects, and whether the default patterns filter them.
-- uses: project_platforms, listing_entries
WITH entries AS (
    SELECT
        l.*,
        CASE entity_type
            WHEN 'space' THEN regexp_matches(l.name, '(?i)^private')
            WHEN 'chart' THEN regexp_matches(l.name, '(?i)^.*draft')
            ELSE regexp_matches(l.name, '(?i)^tmp')
        END IS TRUE AS denied
    FROM listing_entries l JOIN project_platforms p USING (project_uuid)
    WHERE is_newest AND regexp_matches(p.name, '(?i)^sandbox') IS NOT TRUE
)
SELECT e.*, e.denied OR (e.entity_type <> 'space' AND e.space_uuid IS NOT NULL AND s.uuid IS NULL)
    AS filtered
FROM entries e
LEFT JOIN entries s
    ON s.entity_type = 'space' AND NOT s.denied AND s.project_uuid = e.project_uuid
    AND s.uuid = e.space_uuid
