-- uses: writes
SELECT row_key, qualifier, arg_max(cell_value, (source_pos, seq)) AS cell_value, max(source_pos)::VARCHAR AS source_pos
FROM writes
WHERE source_pos IS NOT NULL
GROUP BY ALL
