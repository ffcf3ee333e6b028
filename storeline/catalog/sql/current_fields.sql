-- uses: current_aspects
SELECT * FROM (
    SELECT
        entity_urn, aspect, unnest(fields, max_depth := 2),
        generate_subscripts(fields, 1) AS position
    FROM current_aspects
    WHERE aspect IN ('schemaMetadata', 'editableSchemaMetadata')
)
WHERE name IS NOT NULL
