-- uses: routed
SELECT target_name, row_key, cell.key AS qualifier, arg_max(cell.value, seq) AS cell_value
FROM (SELECT *, unnest(map_entries(written)) AS cell FROM routed)
GROUP BY ALL
