-- uses: changes, current_cells
WITH stored AS (
    SELECT row_key, map_from_entries(list((qualifier, cell_value))) AS cells
    FROM (SELECT row_key, qualifier, arg_max(cell_value, cell_family) AS cell_value FROM current_cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT log_partition, log_offset, row_key, cells IS NOT NULL AS found,
       to_json(map_from_entries(list_sort(map_entries(map_concat(cells, lineage)))))::VARCHAR AS record_json
FROM changes LEFT JOIN stored USING (row_key)
