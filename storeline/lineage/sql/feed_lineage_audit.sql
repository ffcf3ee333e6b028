-- uses: table_copies, current_fields, current_dataset_edges, current_column_links
WITH hops AS (
    SELECT b.*, a.dataset_urn AS previous_urn, coalesce(a.names, []) AS carried
    FROM table_copies b
    LEFT JOIN table_copies a
        ON (a.schema_name, a.table_name, a.copy_no + 1) = (b.schema_name, b.table_name, b.copy_no)
), listed AS (
    SELECT entity_urn, list(name) AS found
    FROM current_fields
    WHERE aspect = 'schemaMetadata'
    GROUP BY ALL
), linked AS (
    SELECT downstream_urn, upstream_urn, list(downstream_field) AS found
    FROM current_column_links
    WHERE downstream_field = upstream_field
    GROUP BY ALL
), gaps AS (
    SELECT
        schema_name, table_name, copy_no, hops.dataset_urn,
        list_sort(list_distinct([n FOR n IN names IF n NOT IN coalesce(listed.found, [])]))
            AS missing_fields,
        previous_urn IS NOT NULL AND edge.upstream_urn IS NULL AS missing_edge,
        list_sort(list_distinct([n FOR n IN carried IF n NOT IN coalesce(linked.found, [])]))
            AS unlinked_fields
    FROM hops
    LEFT JOIN listed ON entity_urn = hops.dataset_urn
    LEFT JOIN linked ON downstream_urn = hops.dataset_urn AND linked.upstream_urn = previous_urn
    LEFT JOIN current_dataset_edges edge
        ON edge.dataset_urn = hops.dataset_urn AND edge.upstream_urn = previous_urn
)
SELECT *, NOT missing_edge AND missing_fields = [] AND unlinked_fields = [] AS complete FROM gaps
