SELECT row_key, cell_family, qualifier, arg_max(cell_value, written_at) AS cell_value, max(written_at) AS written_at,
       count(DISTINCT written_at) - 1 AS versions_dropped
FROM store_cells
GROUP BY ALL
