-- uses: current_aspects
SELECT DISTINCT entity_urn AS dataset_urn, edge.dataset AS upstream_urn
FROM (SELECT *, unnest(upstreams) AS edge FROM current_aspects WHERE aspect = 'upstreamLineage')
WHERE edge.dataset IS NOT NULL
