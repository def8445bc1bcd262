-- uses: timed_metrics
WITH verdicts AS (
    SELECT *, coalesce((timestamp_op // 10000 + 1) * 10000 <= max(timestamp_op) OVER earlier - 5000, false) AS is_late
    FROM timed_metrics
    WINDOW earlier AS (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT log_partition, make_timestamptz(timestamp_op // 10000 * 10000000) AS window_start,
       count(*) FILTER (NOT is_late) AS timely, count(*) FILTER (is_late) AS late,
       (sum(num) FILTER (NOT is_late))::DECIMAL(38, 0) AS timely_sum
FROM verdicts
GROUP BY ALL
