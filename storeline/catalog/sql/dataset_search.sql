-- uses: named_datasets, current_aspects, current_fields
SELECT dataset_urn, platform, d.name, f.name AS field, first(f.type ORDER BY position) AS field_type
FROM named_datasets d
LEFT JOIN current_fields f ON entity_urn = dataset_urn AND aspect = 'schemaMetadata'
WHERE contains(translate(d.name, 'CUSTOMER', 'customer'), 'customers')
    AND dataset_urn IN (SELECT entity_urn FROM current_aspects)
    AND dataset_urn NOT IN (SELECT entity_urn
        FROM current_aspects WHERE aspect = 'status' AND removed)
GROUP BY ALL
