-- uses: judged_answers
SELECT
    crawl_no, project_uuid, endpoint, object_key, attempts, response_id, verdict,
    CASE
        WHEN verdict <> 'ok' THEN NULL
        WHEN json_type(results) = 'ARRAY' THEN json_array_length(results)
        WHEN json_type(results) <> 'NULL' THEN 1
        ELSE 0
    END::INTEGER AS result_count
FROM judged_answers
