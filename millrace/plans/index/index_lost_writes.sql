-- uses: index_fields, routed_failures
WITH arrived AS (
    FROM field_writes ANTI JOIN (FROM routed_failures WHERE disposition = 'drop') USING (log_partition, log_offset)
    QUALIFY seq >= max(seq) FILTER (action = 'index') OVER (PARTITION BY field_writes.doc_id)
), actual AS (
    SELECT doc_id, field, arg_max(field_value, seq) AS actual_value FROM arrived GROUP BY ALL
)
SELECT doc_id, field, field_value AS expected_value, actual_value,
       doc_id NOT IN (SELECT doc_id FROM actual) AS document_lost
FROM index_fields FULL JOIN actual USING (doc_id, field)
WHERE field_value IS DISTINCT FROM actual_value
