-- uses: upstream_distances
SELECT
    dataset_urn, min(hops) AS hops,
    first(upstream_urn ORDER BY d.hops, upstream_urn) AS nearest_start, count(*) AS starts
FROM upstream_distances d
WHERE ends_with(upstream_urn, '.customers,PROD)') AND d.hops <= 5
GROUP BY dataset_urn
