-- uses: content_details, listing_entries
SELECT
    d.project_uuid, object_key AS chart_uuid, d.name, description, updated_at,
    coalesce(
        nullif(entry ->> 'chartKind', ''), nullif(entry ->> 'chartType', ''),
        nullif(results ->> 'chartKind', ''), nullif(results ->> 'chartType', '')
    ) AS chart_kind,
    CASE
        WHEN chart_kind IN ('table', 'treemap') THEN 'TABLE'
        WHEN chart_kind = 'big_number' THEN 'TEXT'
        WHEN chart_kind IN ('line', 'area', 'scatter', 'pie') THEN upper(chart_kind)
        WHEN chart_kind IN ('vertical_bar', 'horizontal_bar', 'cartesian', 'mixed', 'funnel')
            THEN 'BAR'
    END AS chart_type,
    format('https://bi.example/projects/{}/saved/{}/view', d.project_uuid, object_key) AS url,
    owner_urn, owner_name
FROM content_details d
LEFT JOIN listing_entries l
    ON is_newest AND entity_type = 'chart' AND l.project_uuid = d.project_uuid AND uuid = object_key
WHERE endpoint = 'chart'
