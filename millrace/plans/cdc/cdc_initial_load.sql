-- uses: current_cells
WITH cells AS (
    SELECT *, qualifier = 'DELETE_FLAG' AND cell_value = 'true' AS is_flag FROM current_cells WHERE cell_family = 'info'
), image_columns AS (
    SELECT row_key, qualifier, nullif(cell_value, '\N') AS cell_value
    FROM cells
    WHERE NOT is_flag AND qualifier <> 'seq_no'
    UNION
    SELECT row_key, 'seq_no', row_key FROM cells
), images AS (
    SELECT row_key, map_from_entries(list_sort(list((qualifier, cell_value)))) AS image FROM image_columns GROUP BY ALL
)
SELECT row_key AS record_key, 0 AS step,
       to_json({'table': 'RISK.SCREENING', 'op_type': 'I', 'after': image})::VARCHAR AS record_json
FROM images
UNION ALL
SELECT row_key, 1, to_json({'table': 'RISK.SCREENING', 'op_type': 'D', 'before': {'seq_no': row_key}})::VARCHAR
FROM cells
WHERE is_flag
