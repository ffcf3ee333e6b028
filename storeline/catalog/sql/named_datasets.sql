-- uses: current_dataset_edges
SELECT
    dataset_urn, regexp_extract_all(dataset_urn, form, 1)[1] AS platform,
    regexp_extract_all(dataset_urn, form, 2)[1] AS name
FROM (
    SELECT *, '(?s)^urn:li:dataset:\(urn:li:dataPlatform:([^,]*),(.*),PROD\)$' AS form
    FROM (
        SELECT entity_urn AS dataset_urn FROM aspect_proposals
        UNION SELECT upstream_urn FROM current_dataset_edges
    )
)
