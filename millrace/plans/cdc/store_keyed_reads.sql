-- uses: merged_cells, merged_fields
WITH hits AS (
    SELECT doc_id AS row_key FROM merged_fields WHERE field = 'is_hit' AND field_value = 'Y'
    EXCEPT
    SELECT doc_id FROM merged_fields WHERE field = 'DELETE_FLAG' AND field_value = 'true'
)
SELECT 'get' AS read_kind, row_key, cell_family, qualifier, cell_value FROM hits LEFT JOIN merged_cells USING (row_key)
UNION ALL
SELECT 'scan', row_key, cell_family, qualifier, cell_value
FROM merged_cells
WHERE cell_family = 'info' AND row_key >= '100' AND row_key < '107'
