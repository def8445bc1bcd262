-- uses: metrics
SELECT id, arg_max(next_num, seq) AS num, arg_max(ts, seq) AS ts, arg_max(timestamp_op, seq) AS timestamp_op,
       count(*) AS published
FROM metrics
WHERE id <> ''
GROUP BY id
