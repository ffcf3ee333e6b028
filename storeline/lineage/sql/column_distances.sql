-- The fewest edges between two columns, separately for paths that are pure copies and others.
-- uses: current_column_links
WITH RECURSIVE links AS (
    SELECT DISTINCT
        [upstream_urn, upstream_field] AS source, [downstream_urn, downstream_field] AS target,
        is_copy
    FROM current_column_links
    WHERE source <> target
), walk (source, target, pure, hops) USING KEY (source, target, pure) AS (
    SELECT source, target, is_copy, 1 FROM links
    UNION ALL
    SELECT DISTINCT w.source, l.target, w.pure AND l.is_copy, w.hops + 1
    FROM walk w
    JOIN links l ON l.source = w.target
    ANTI JOIN recurring.walk r
        ON r.source = w.source AND r.target = l.target AND r.pure = (w.pure AND l.is_copy)
)
SELECT * FROM walk
