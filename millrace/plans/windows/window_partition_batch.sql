-- uses: changes
SELECT log_partition, make_timestamptz(start_us) AS window_start,
       make_timestamptz(start_us + 20000000) AS window_end, count(*) AS changes,
       string_agg(log_offset::VARCHAR, ',' ORDER BY log_offset) AS offsets,
       string_agg(op_type, '' ORDER BY log_offset) AS ops
FROM (SELECT *, epoch_us(time_bucket(INTERVAL 20 SECOND, log_time AT TIME ZONE 'UTC')) AS start_us FROM changes)
GROUP BY log_partition, start_us
