-- uses: table_copies, glossary_links
SELECT
    schema_name, table_name, copy_no, field, dataset_urn,
    [f.description FOR f IN fields IF f.name = field][1] AS description,
    array(
        SELECT DISTINCT term FROM glossary_links l
        WHERE column_name = field AND coalesce(l.table_name, c.table_name) = c.table_name
        ORDER BY term
    ) AS terms
FROM (SELECT *, unnest(list_distinct(names)) AS field FROM table_copies WHERE feed = 'cdc') c
