-- uses: changes
-- Each renamed key with the figures of all keys that renames link it to.
WITH RECURSIVE renamed AS (
    SELECT before_image['seq_no'] AS old_key, row_key, log_time, seq
    FROM changes
    WHERE op_type = 'U' AND before_image['seq_no'] NOT IN ('', row_key)
), links AS (
    SELECT old_key AS a, row_key AS b FROM renamed UNION SELECT row_key, old_key FROM renamed
), reach AS (
    SELECT a AS origin, a AS row_key FROM links
    UNION
    SELECT origin, b FROM reach JOIN links ON a = row_key WHERE b > origin
), members AS (
    SELECT row_key, min(origin) AS origin FROM reach GROUP BY ALL
), figures AS (
    SELECT origin, arg_max(row_key, (log_time, seq)) AS current_key, count(*) AS renames
    FROM renamed JOIN members USING (row_key)
    GROUP BY ALL
)
SELECT row_key, current_key, count(*) OVER (PARTITION BY origin) AS group_size, renames
FROM members JOIN figures USING (origin)
