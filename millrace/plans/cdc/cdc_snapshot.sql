-- uses: writes
SELECT row_key, qualifier, arg_max(cell_value, seq) AS cell_value FROM writes GROUP BY ALL
