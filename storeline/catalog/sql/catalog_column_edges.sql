-- uses: current_column_links
SELECT
    downstream_urn, downstream_field, upstream_urn, upstream_field,
    if(bool_and(is_copy), 'IDENTITY', 'TRANSFORM') AS operation,
    count(*) OVER (PARTITION BY downstream_urn, downstream_field) AS input_count,
    first([u.type FOR u IN upstreams IF u.dataset = upstream_urn][1]) AS dataset_edge_type
FROM current_column_links
GROUP BY 1, 2, 3, 4
