-- uses: classified_records
SELECT
    topic, kind, count(*) AS records, count(DISTINCT log_offset) AS distinct_offsets,
    count(*) FILTER (wrapped) AS wrapped, min(log_offset) AS first_offset,
    max(log_offset) AS last_offset
FROM classified_records
GROUP BY topic, kind
