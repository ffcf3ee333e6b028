WITH RECURSIVE walk (entry_id, next_id, met, path) AS (
    SELECT entry_id, parent_id, [entry_id], [name] FROM glossary_entries
    UNION ALL
    SELECT w.entry_id, p.parent_id, w.met || [p.entry_id], [p.name] || w.path
    FROM walk w JOIN glossary_entries p ON p.entry_id = w.next_id
    WHERE w.next_id <> '' AND NOT list_contains(w.met, p.entry_id)
)
SELECT
    entry_id, kind, name, definition,
    if(kind = 'term', 'urn:li:glossaryTerm:', 'urn:li:glossaryNode:') || entry_id AS urn,
    'urn:li:glossaryNode:' || nullif(parent_id, '') AS parent_urn,
    (len(path) - 1)::INTEGER AS depth, path
FROM glossary_entries JOIN walk USING (entry_id)
QUALIFY depth = max(len(path) - 1) OVER (PARTITION BY entry_id)
