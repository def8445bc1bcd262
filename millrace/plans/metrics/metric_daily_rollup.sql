-- uses: timed_metrics
SELECT id, CAST(make_timestamptz(timestamp_op * 1000) AT TIME ZONE 'Asia/Shanghai' AS DATE) AS local_day,
       count(*) AS events, count(num) AS valued, min(num) AS num_min, max(num) AS num_max,
       sum(num)::DECIMAL(38, 0) AS num_sum, arg_max(num, (timestamp_op, seq)) AS last_num
FROM timed_metrics
WHERE id <> ''
GROUP BY ALL
