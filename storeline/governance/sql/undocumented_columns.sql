-- uses: current_aspects, current_fields
SELECT
    entity_urn AS dataset_urn, name AS field,
    count(*) FILTER (trim(description, E' \t\r\n') <> '') = 0 AS lacks_description,
    count(*) FILTER (list_count(terms) > 0) = 0 AS lacks_term
FROM current_fields
WHERE entity_urn NOT IN (SELECT entity_urn FROM current_aspects WHERE aspect = 'status' AND removed)
GROUP BY 1, 2
HAVING bool_or(aspect = 'schemaMetadata') AND (lacks_description OR lacks_term)
