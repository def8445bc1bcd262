-- uses: writes
WITH steps AS (
    SELECT *, cell_value IS DISTINCT FROM lag(cell_value) OVER (PARTITION BY row_key, qualifier ORDER BY seq) AS is_new
    FROM writes
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY row_key, qualifier ORDER BY seq) AS version_no FROM steps
), versions AS (
    SELECT row_key, qualifier, version_no, cell_value, count(*) AS writes,
           arg_min(log_offset, seq) AS from_offset, arg_min(log_time, seq) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY row_key, qualifier ORDER BY version_no) AS valid_to FROM versions
