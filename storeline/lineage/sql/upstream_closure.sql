-- uses: upstream_distances
SELECT *,
    upstream_urn NOT IN (SELECT dataset_urn FROM upstream_distances) AS is_origin,
    EXISTS (
        FROM upstream_distances b
        WHERE b.dataset_urn = a.upstream_urn AND b.upstream_urn = a.dataset_urn
    ) AS mutual
FROM upstream_distances a
