-- uses: current_aspects
WITH nodes AS (
    SELECT *,
        coalesce(nullif(schema_name, ''), nullif(database_name, ''), 'default') || '.' || name
            AS dataset,
        format('urn:li:dataset:(urn:li:dataPlatform:dbt,{},PROD)', dataset) AS node_urn,
        format('urn:li:dataset:(urn:li:dataPlatform:clickhouse,{},PROD)', dataset) AS sibling_urn
    FROM model_nodes
    WHERE resource_type IN ('model', 'source')
), upstreams AS (
    SELECT n.node_id, list(DISTINCT u.node_urn ORDER BY u.node_urn) AS urns
    FROM (SELECT node_id, unnest(depends_on) AS needed FROM nodes) n
    JOIN nodes u ON u.node_id = n.needed
    GROUP BY ALL
)
SELECT
    node_id, resource_type, node_urn, sibling_urn,
    sibling_urn IN (SELECT entity_urn FROM aspect_proposals) AS sibling_known,
    coalesce(nullif(a.description, ''), nullif(n.description, '')) AS description,
    resource_type = 'model' AND coalesce(raw_code, '') <> '' AS has_sql,
    coalesce(urns, []) AS upstream_urns
FROM nodes n
LEFT JOIN upstreams USING (node_id)
LEFT JOIN current_aspects a ON entity_urn = sibling_urn AND aspect = 'editableDatasetProperties'
