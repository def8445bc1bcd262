-- uses: writes, current_cells
-- The exported cells after the whole log.
SELECT row_key, cell_family, qualifier, arg_max(cell_value, seq) AS cell_value, max(seq) > 0 AS from_log
FROM (
    SELECT row_key, cell_family, qualifier, cell_value, 0 AS seq FROM current_cells
    UNION ALL
    SELECT row_key, 'info', qualifier, cell_value, seq FROM writes
)
GROUP BY ALL
