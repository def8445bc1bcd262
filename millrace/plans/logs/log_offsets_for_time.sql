-- uses: both_logs
WITH moments AS (
    SELECT source_log, log_partition, log_offset, log_time,
           unnest(generate_series(TIMESTAMP '2025-03-06', TIMESTAMP '2025-03-13', INTERVAL 1 DAY)) AT TIME ZONE 'UTC'
               AS replay_from
    FROM both_logs
), starts AS (
    SELECT *,
           min(log_offset) FILTER (log_time >= replay_from) OVER (PARTITION BY source_log, log_partition, replay_from)
               AS start_offset
    FROM moments
)
SELECT source_log, log_partition, replay_from, start_offset,
       count(*) FILTER (log_offset >= start_offset) AS records,
       count(*) FILTER (log_offset >= start_offset AND log_time < replay_from) AS older_records
FROM starts
GROUP BY ALL
