-- uses: changes
WITH cells AS (
    SELECT source_table, op_type, log_time, log_day, unnest(map_values(marked)) AS stored,
           unnest(map_keys(image)) AS column_name, unnest(map_values(image)) AS text
    FROM changes
), sources AS (
    SELECT source_table, count(*) FILTER (op_type = 'I') AS inserts, min(log_day) AS first_day FROM changes GROUP BY ALL
)
SELECT c.source_table, column_name, count(*) AS occurrences,
       count(*) FILTER (stored IS DISTINCT FROM text) AS blanks,
       count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) AS numbers,
       max(length(coalesce(text, ''))) AS max_length,
       min(log_time) AS first_seen, max(log_time) AS last_seen,
       inserts - count(*) FILTER (op_type = 'I') AS inserts_without,
       min(log_day) > first_day AS added_later
FROM cells c JOIN sources s ON s.source_table IS NOT DISTINCT FROM c.source_table
GROUP BY c.source_table, column_name, inserts, first_day
