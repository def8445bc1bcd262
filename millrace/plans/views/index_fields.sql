-- uses: field_writes
-- The fields of an index that starts empty.
SELECT doc_id, field, arg_max(field_value, seq) AS field_value
FROM (FROM field_writes QUALIFY seq >= max(seq) FILTER (action = 'index') OVER (PARTITION BY doc_id))
GROUP BY ALL
