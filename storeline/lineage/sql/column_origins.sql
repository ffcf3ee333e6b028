-- uses: column_distances
SELECT
    target[1] AS dataset_urn, target[2] AS field, source[1] AS origin_urn,
    source[2] AS origin_field,
    min(hops) AS hops, bool_or(pure) AS pure_copy
FROM column_distances a
WHERE NOT EXISTS (FROM column_distances b WHERE b.target = a.source)
GROUP BY ALL
