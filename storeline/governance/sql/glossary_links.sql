SELECT entry_id AS term, link.table_name, link.column_name
FROM (SELECT *, unnest(links) AS link FROM glossary_entries WHERE kind = 'term')
WHERE link IS NOT NULL
