-- A breadth-first walk: a pair is first met at its shortest distance and never again.
-- uses: current_dataset_edges
WITH RECURSIVE walk (dataset_urn, upstream_urn, hops) USING KEY (dataset_urn, upstream_urn) AS (
    SELECT dataset_urn, upstream_urn, 1 FROM current_dataset_edges
    UNION ALL
    SELECT DISTINCT w.dataset_urn, e.upstream_urn, w.hops + 1
    FROM walk w
    JOIN current_dataset_edges e ON e.dataset_urn = w.upstream_urn
    ANTI JOIN recurring.walk r ON r.dataset_urn = w.dataset_urn AND r.upstream_urn = e.upstream_urn
)
SELECT * FROM walk WHERE dataset_urn <> upstream_urn
