-- uses: writes
WITH cells AS (
    SELECT row_key, qualifier, arg_max(cell_value, seq) AS cell_value, max(seq) AS written FROM writes GROUP BY ALL
), inserts AS (
    SELECT row_key, max(seq) AS inserted FROM changes WHERE op_type = 'I' GROUP BY ALL
)
SELECT row_key, qualifier, cell_value
FROM cells LEFT JOIN inserts USING (row_key)
WHERE qualifier <> 'DELETE_FLAG' OR (written >= coalesce(inserted, 0) AND cell_value <> '\N')
