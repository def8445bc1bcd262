-- uses: field_writes
WITH documents AS (
    SELECT arg_max(log_partition, seq) AS log_partition, max(log_offset) AS log_offset, doc_id,
           max(seq) FILTER (action = 'index') AS replaced
    FROM actions
    GROUP BY doc_id
), fields AS (
    SELECT doc_id, field, arg_max(field_value, seq) AS field_value
    FROM field_writes JOIN documents USING (doc_id)
    WHERE seq >= coalesce(replaced, 0)
    GROUP BY ALL
)
SELECT log_partition, log_offset, doc_id, if(replaced IS NULL, 'update', 'index') AS action,
       to_json(map_from_entries(list_sort(list((field, field_value)))))::VARCHAR AS doc_json
FROM documents JOIN fields USING (doc_id)
GROUP BY ALL
