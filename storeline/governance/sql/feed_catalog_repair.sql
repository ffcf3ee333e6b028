-- uses: table_copies, feed_lineage_publish, topic_schema_publish
-- uses: dataset_term_links, column_term_links
WITH logged AS (
    FROM (SELECT *, 1 AS log FROM aspect_proposals UNION ALL SELECT *, 2 FROM feed_proposals)
    QUALIFY row_number() OVER (PARTITION BY entity_urn, aspect ORDER BY log DESC, proposal_id DESC) = 1
), kept AS (
    SELECT
        entity_urn, aspect,
        coalesce(list_unique(CASE
            WHEN aspect = 'upstreamLineage' THEN [u.dataset FOR u IN upstreams]
            WHEN aspect IN ('schemaMetadata', 'editableSchemaMetadata') THEN [f.name FOR f IN fields]
        END), 0) AS entries,
        coalesce(if(aspect = 'upstreamLineage', list_unique(flatten([
            [[e.field, s.dataset, s.field] FOR s IN e.sources IF s.dataset || s.field IS NOT NULL]
            FOR e IN field_lineage IF e.field IS NOT NULL
        ])), 0), 0) AS column_edges
    FROM logged
), written (entity_urn, aspect, entries, column_edges, stamps) AS (
    SELECT downstream_urn, 'upstreamLineage', 1, count(field), 1 FROM feed_lineage_publish GROUP BY ALL
    UNION
    SELECT topic_urn, 'schemaMetadata', count(DISTINCT field), 0, 2 FROM topic_schema_publish GROUP BY ALL
    UNION
    SELECT dataset_urn, 'editableDatasetProperties', 0, 0, 0 FROM dataset_term_links
    UNION
    SELECT dataset_urn, 'glossaryTerms', len(terms), 0, 1 FROM dataset_term_links
    UNION
    SELECT
        dataset_urn, 'editableSchemaMetadata', count(DISTINCT field), 0,
        2 + count(field) FILTER (WHERE terms != [])
    FROM (SELECT DISTINCT dataset_urn FROM dataset_term_links)
    LEFT JOIN column_term_links USING (dataset_urn)
    GROUP BY ALL
)
SELECT
    entity_urn, aspect,
    CASE WHEN w.stamps IS NULL THEN 'kept' WHEN k.entries IS NULL THEN 'added' ELSE 'replaced' END
        AS outcome,
    coalesce(w.entries, k.entries)::INT AS entries,
    coalesce(w.column_edges, k.column_edges)::INT AS column_edges,
    coalesce(w.stamps, 0)::INT AS stamps,
    if(w.stamps > 0, TIMESTAMP '2025-06-30 15:00:00', NULL) AS stamped_at,
    if(w.stamps > 0, 'urn:li:corpuser:catalog', NULL) AS stamped_by
FROM kept k
FULL JOIN written w USING (entity_urn, aspect)
