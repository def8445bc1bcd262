-- uses: changes
WITH last_writers AS (
    SELECT *
    FROM (SELECT *, unnest(map_keys(written)) AS qualifier FROM changes)
    QUALIFY seq = max(seq) OVER (PARTITION BY row_key, source_table, op_type, qualifier)
)
SELECT log_partition, log_offset, row_key, op_type, count(*) AS columns_decided
FROM last_writers
GROUP BY ALL
