-- uses: changes
WITH table_columns AS (
    SELECT source_table AS own_table, list_sort(list_distinct(flatten(list(map_keys(image))))) AS names
    FROM changes
    GROUP BY ALL
), sent AS (
    SELECT log_partition, log_offset, source_table, op_type, marked, unnest(names) AS name
    FROM changes JOIN table_columns ON source_table IS NOT DISTINCT FROM own_table
)
SELECT log_partition, log_offset, source_table, op_type,
       to_json(map_from_entries(list_sort(list((name, marked[name])))))::VARCHAR AS row_json
FROM sent
GROUP BY ALL
