-- uses: current_aspects
SELECT
    entity_urn AS downstream_urn, entry.field AS downstream_field, source.dataset AS upstream_urn,
    source.field AS upstream_field, entry.operation IS NOT DISTINCT FROM 'IDENTITY' AS is_copy,
    upstreams
FROM (
    SELECT *, unnest(entry.sources) AS source
    FROM (
        SELECT entity_urn, upstreams, unnest(field_lineage) AS entry
        FROM current_aspects
        WHERE aspect = 'upstreamLineage'
    )
)
WHERE entry.field IS NOT NULL AND source.dataset IS NOT NULL AND source.field IS NOT NULL
