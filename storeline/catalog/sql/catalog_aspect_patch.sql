-- uses: current_dataset_edges
WITH patched AS (
    SELECT
        entity_urn,
        first(description ORDER BY proposal_id)
            FILTER (aspect = 'editableDatasetProperties' AND description <> '') AS description,
        list([u.dataset FOR u IN upstreams]) FILTER (aspect = 'upstreamLineage') AS urns,
        list(flatten([[f.name || '=' || t FOR t IN f.terms] FOR f IN fields]))
            FILTER (aspect = 'editableSchemaMetadata') AS terms
    FROM aspect_proposals
    GROUP BY entity_urn
)
SELECT
    entity_urn, description,
    coalesce(list_sort(list_distinct(flatten(urns))), []) AS upstream_urns,
    coalesce(list_sort(list_distinct(flatten(terms))), []) AS field_terms,
    (
        len(upstream_urns)
        - (SELECT count(*) FROM current_dataset_edges WHERE dataset_urn = entity_urn)
    )::INTEGER AS rescued_upstreams
FROM patched
