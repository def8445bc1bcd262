-- uses: current_cells
SELECT row_key, qualifier, cell_value, written_at
FROM current_cells
WHERE cell_family = 'cf1' AND row_key >= '100' AND row_key < '107'
