-- uses: current_cells, exported_documents
WITH stored AS (
    SELECT row_key, map_from_entries(list((qualifier, cell_value))) AS cells
    FROM current_cells
    WHERE cell_family = 'info'
    GROUP BY ALL
), compared AS (
    SELECT *, unnest(['seq_no', 'is_hit', 'is_hit2', 'DELETE_FLAG']) AS field
    FROM stored JOIN exported_documents ON doc_id = row_key
)
SELECT row_key, field, 'mismatch' AS issue,
       nullif(cells[field], '\N') AS store_value, nullif(doc[field], '\N') AS index_value
FROM compared
WHERE store_value IS DISTINCT FROM index_value
UNION ALL
SELECT row_key, NULL, 'missing_document', NULL, NULL FROM stored ANTI JOIN index_docs ON doc_id = row_key
UNION ALL
SELECT doc_id, NULL, 'orphan_document', NULL, NULL FROM index_docs ANTI JOIN stored ON doc_id = row_key
