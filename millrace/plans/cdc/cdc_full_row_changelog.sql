-- uses: writes, current_cells
WITH versions AS (
    SELECT row_key, qualifier, seq, cell_value FROM writes
    UNION ALL
    SELECT row_key, qualifier, 0, cell_value FROM current_cells WHERE cell_family = 'info'
), wanted AS (
    SELECT log_partition, log_offset, row_key, op_type, seq, qualifier
    FROM changes JOIN (SELECT DISTINCT row_key, qualifier FROM versions) USING (row_key)
)
SELECT log_partition, log_offset, row_key, op_type,
       to_json(map_from_entries(list_sort(list((qualifier, cell_value)))))::VARCHAR AS row_json
FROM wanted ASOF JOIN versions USING (row_key, qualifier, seq)
GROUP BY ALL
