-- uses: connector_dataset_edges, topic_schema_fields
SELECT DISTINCT
    connector_name, topic, field, input_namespace, input_name, output_namespace, output_name,
    'DIRECT' AS transformation_type, 'IDENTITY' AS transformation_subtype
FROM connector_dataset_edges JOIN topic_schema_fields USING (topic)
