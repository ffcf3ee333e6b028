-- uses: judged_answers
SELECT project_uuid, endpoint, object_key, results
FROM judged_answers WHERE is_newest AND verdict = 'ok'
