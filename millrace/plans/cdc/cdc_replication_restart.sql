-- uses: writes, index_fields
WITH stored AS (
    SELECT row_key, count(DISTINCT qualifier) AS store_cell_count,
           arg_max(cell_value, seq) FILTER (qualifier = 'is_hit') AS store_is_hit,
           bool_or(qualifier = 'DELETE_FLAG') AS store_deleted
    FROM writes
    GROUP BY ALL
), indexed AS (
    SELECT doc_id AS row_key, max(field_value) FILTER (field = 'is_hit') AS index_is_hit,
           bool_or(field = 'DELETE_FLAG') AS index_deleted
    FROM index_fields
    GROUP BY ALL
), logged AS (
    SELECT row_key, count(*) AS changelog_records, max(log_offset) AS last_offset FROM changes GROUP BY ALL
)
SELECT * FROM stored LEFT JOIN indexed USING (row_key) JOIN logged USING (row_key)
