WITH copies AS (
    SELECT *,
        unnest(
            if(
                feed = 'cdc',
                [
                    'postgres,defaultdb.{}.{}', 'kafka,store.{}.{}', 'clickhouse,queue_{}.{}',
                    'clickhouse,{}.{}_mv', 'clickhouse,{}.{}'
                ],
                ['postgres,defaultdb.{}.{}', 'clickhouse,remote_{}.{}']
            )
        ) AS pattern,
        unnest(if(feed = 'cdc', [1, 2, 3, 4, 5], [1, 2])) AS copy_no
    FROM db_objects
    WHERE platform = 'postgres' AND feed IN ('cdc', 'federated')
)
SELECT
    feed, schema_name, table_name, copy_no, description, fields,
    format('urn:li:dataset:(urn:li:dataPlatform:' || pattern || ',PROD)', schema_name, table_name)
        AS dataset_urn,
    [f.name FOR f IN fields IF f.name IS NOT NULL]
        || if(feed = 'cdc' AND copy_no > 1, ['__op', '__source_ts_ms', '__deleted'], []) AS names
FROM copies
