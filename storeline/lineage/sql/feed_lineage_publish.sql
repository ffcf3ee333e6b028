-- uses: table_copies
SELECT DISTINCT *, if(field IS NULL, NULL, 'IDENTITY') AS operation
FROM (
    SELECT
        a.dataset_urn AS upstream_urn, b.dataset_urn AS downstream_urn,
        if(a.feed = 'cdc', 'TRANSFORMED', 'COPY') AS edge_type, unnest(a.names || [NULL]) AS field
    FROM table_copies a JOIN table_copies b USING (schema_name, table_name)
    WHERE b.copy_no = a.copy_no + 1
)
