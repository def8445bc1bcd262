-- uses: index_fields, exported_documents
-- The fields of the exported documents after the whole log.
WITH kept AS (
    FROM exported_documents ANTI JOIN index_fields USING (doc_id)
), versions AS (
    SELECT doc_id, unnest(map_keys(doc)) AS field, unnest(map_values(doc)) AS field_value, 0 AS seq FROM kept
    UNION ALL
    SELECT doc_id, field, field_value, seq FROM field_writes SEMI JOIN kept USING (doc_id)
)
SELECT doc_id, field, arg_max_null(field_value, seq) AS field_value FROM versions GROUP BY ALL
UNION ALL
SELECT doc_id, field, field_value FROM index_fields
