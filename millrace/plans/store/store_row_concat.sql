-- uses: current_cells
SELECT row_key, cell_family, string_agg(cell_value, '_' ORDER BY qualifier) AS row_text, count(*) AS cells
FROM current_cells
GROUP BY ALL
