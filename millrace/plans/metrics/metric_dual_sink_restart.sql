-- uses: metrics, group_positions
SELECT id, arg_max(next_num, seq) AS num, arg_max(ts, seq) AS ts, arg_max(timestamp_op, seq) AS timestamp_op,
       count(*) AS documents
FROM metrics JOIN group_positions USING (topic, log_partition)
WHERE group_name = 'metric-etl' AND log_offset >= next_offset AND id <> ''
GROUP BY id
