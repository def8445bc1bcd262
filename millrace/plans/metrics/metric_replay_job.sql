-- uses: metrics
WITH starts AS (
    SELECT log_partition, min(log_offset) AS start_offset
    FROM metric_log
    WHERE log_time >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
    GROUP BY ALL
)
SELECT log_partition, log_offset, id, next_num AS num, ts, timestamp_op
FROM metrics JOIN starts USING (log_partition)
WHERE log_offset >= start_offset
