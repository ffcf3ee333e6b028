-- uses: record_schemas
WITH listed AS (
    SELECT *,
        unnest(list_distinct(topics)) AS topic,
        coalesce(connector_class ILIKE '%sink%', false) AS is_sink
    FROM connectors
), named AS (
    SELECT *,
        'kafka://' || coalesce(bootstrap_servers, 'kafka:9092') AS broker,
        coalesce(
            nullif(if(is_sink, sink_namespace, source_namespace), ''), job_namespace,
            'kafka-connect'
        ) AS far_namespace,
        coalesce(nullif(if(is_sink, sink_database, source_database), '') || '.', '') || CASE
            WHEN is_sink OR connector_class LIKE 'io.debezium.%'
                THEN regexp_extract(topic, '([^.]*\.)?[^.]*$')
            WHEN source_prefix <> '' AND topic LIKE '%.%' THEN regexp_replace(topic, '^[^.]*\.', '')
            WHEN source_prefix <> '' THEN source_prefix || '.' || topic
            ELSE topic
        END AS far_name
    FROM listed
    WHERE topic IN (SELECT topic FROM record_schemas)
)
SELECT
    connector_name, topic, is_sink,
    if(is_sink, broker, far_namespace) AS input_namespace,
    if(is_sink, topic, far_name) AS input_name,
    if(is_sink, far_namespace, broker) AS output_namespace,
    if(is_sink, far_name, topic) AS output_name
FROM named
