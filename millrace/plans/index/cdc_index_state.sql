-- uses: index_fields
SELECT doc_id,
       max(field_value) FILTER (field = 'seq_no') AS seq_no,
       max(field_value) FILTER (field = 'is_hit') AS is_hit,
       max(field_value) FILTER (field = 'is_hit2') AS is_hit2,
       bool_or(field = 'DELETE_FLAG') AS deleted
FROM index_fields
GROUP BY ALL
