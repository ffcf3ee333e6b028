-- uses: named_datasets, current_dataset_edges, current_fields
SELECT *,
    (SELECT count(*) FROM current_dataset_edges e WHERE e.dataset_urn = d.dataset_urn)
        AS upstream_count,
    (SELECT count(*) FROM current_dataset_edges e WHERE e.upstream_urn = d.dataset_urn)
        AS downstream_count,
    (
        SELECT count(DISTINCT f.name) FROM current_fields f
        WHERE entity_urn = dataset_urn AND aspect = 'schemaMetadata'
    ) AS field_count,
    count(*) OVER (PARTITION BY platform) AS platform_datasets
FROM named_datasets d
