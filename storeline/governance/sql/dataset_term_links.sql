-- uses: table_copies, glossary_links
SELECT
    schema_name, table_name, copy_no, dataset_urn, description,
    array(
        SELECT DISTINCT term FROM glossary_links l
        WHERE column_name IS NULL AND coalesce(l.table_name, c.table_name) = c.table_name
        ORDER BY term
    ) AS terms
FROM table_copies c
WHERE feed = 'cdc'
