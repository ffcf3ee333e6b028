-- uses: bi_chart_column_edges, term_propagation
SELECT
    project_uuid, chart_uuid, uses.dataset_urn, column_name, term, hops > 0 AS inherited,
    origin_urn, origin_field
FROM bi_chart_column_edges uses
JOIN term_propagation held ON held.dataset_urn = uses.dataset_urn AND field = column_name
