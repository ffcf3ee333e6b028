-- uses: newest_results
SELECT *,
    results ->> 'name' AS name, coalesce(results ->> 'description', '') AS description,
    results ->> 'updatedAt' AS changed,
    CASE
        WHEN changed SIMILAR TO '\d{10}' THEN make_timestamp(try_cast(changed AS BIGINT) * 1000000)
        WHEN changed SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?'
            THEN try_cast(changed AS TIMESTAMP)
        WHEN changed SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
            THEN make_timestamp(epoch_us(try_cast(changed AS TIMESTAMPTZ)))
    END AS updated_at,
    results -> 'updatedByUser' AS editor,
    'urn:li:corpuser:' || coalesce(nullif(editor ->> 'email', ''), editor ->> 'userUuid')
        AS owner_urn,
    coalesce(
        nullif(
            concat_ws(' ', nullif(editor ->> 'firstName', ''), nullif(editor ->> 'lastName', '')),
            ''
        ),
        editor ->> 'userUuid'
    ) AS owner_name,
    nullif(results ->> 'tableName', '') AS table_name,
    coalesce(nullif(results ->> '$.metricQuery.exploreName', ''), table_name) AS explore
FROM newest_results
WHERE endpoint IN ('chart', 'dashboard')
