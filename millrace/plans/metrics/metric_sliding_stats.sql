-- uses: timed_metrics
SELECT id, make_timestamptz((timestamp_op // 60000 - minutes_back) * 60000000) AS window_start,
       count(*) AS events, min(num) AS num_min, max(num) AS num_max, sum(num)::DOUBLE / count(*) AS num_avg
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM timed_metrics WHERE id <> '' AND num IS NOT NULL)
GROUP BY ALL
