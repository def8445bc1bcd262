-- uses: judged
-- The changes that have a route and all of its key columns.
WITH keyed AS (
    SELECT target_name, seq, written, [image[k] FOR k IN string_split(key_columns, ',')] AS source_key
    FROM judged JOIN table_routes USING (source_table)
    WHERE envelope_fault IS NULL
)
SELECT *, list_aggregate(source_key, 'string_agg', '_') AS row_key
FROM keyed
WHERE list_count(source_key) = len(source_key) AND source_key <> ['']
