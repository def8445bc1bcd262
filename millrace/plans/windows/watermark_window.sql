-- uses: timed_metrics
SELECT id, make_timestamptz(timestamp_op // 10000 * 10000000) AS window_start,
       count(*) AS events, sum(num)::DECIMAL(38, 0) AS num_sum
FROM timed_metrics
WHERE (timestamp_op // 10000 + 1) * 10000 <= (SELECT max(timestamp_op) - 5000 FROM timed_metrics)
GROUP BY ALL
