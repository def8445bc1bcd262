-- uses: writes
WITH cells AS (
    SELECT log_day, row_key, qualifier, arg_max(cell_value, seq) AS cell_value FROM writes GROUP BY ALL
), texts AS (
    SELECT log_day, row_key, to_json(map_from_entries(list_sort(list((qualifier, cell_value)))))::VARCHAR AS cells_json
    FROM cells
    GROUP BY ALL
)
SELECT log_day, row_key, count(*) AS changes,
       coalesce(arg_max(op_type, seq) FILTER (op_type <> 'U'), 'U') AS net_op, cells_json
FROM changes JOIN texts USING (log_day, row_key)
GROUP BY ALL
