SELECT *,
    count(*) OVER request AS attempts,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status = 401 THEN 'unauthorized'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_valid(body) IS NOT TRUE THEN 'not_json'
        WHEN (body ->> '$.status') IS DISTINCT FROM 'ok' THEN 'not_ok'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'ok' THEN body -> '$.results' END AS results,
    crawl_no = max(crawl_no) OVER () AS is_newest
FROM bi_responses
WINDOW request AS (PARTITION BY crawl_no, project_uuid, endpoint, object_key)
QUALIFY response_id = max(response_id) OVER request
