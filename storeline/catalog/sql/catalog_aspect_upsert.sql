-- uses: current_aspects
SELECT
    entity_urn, aspect, proposal_id, producer,
    coalesce([u.dataset FOR u IN upstreams IF u.dataset IS NOT NULL], []) AS upstream_urns,
    coalesce([f.name FOR f IN fields IF f.name IS NOT NULL], []) AS field_names,
    description, removed
FROM current_aspects
