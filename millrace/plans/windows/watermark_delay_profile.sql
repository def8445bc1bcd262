-- uses: timed_metrics
WITH behind AS (
    SELECT log_partition,
           max(timestamp_op) OVER (PARTITION BY log_partition ORDER BY log_offset) - timestamp_op AS lateness
    FROM timed_metrics
)
SELECT log_partition, delay_ms, count(*) AS events, count(*) FILTER (lateness > delay_ms) AS late_events,
       late_events / count(*) AS late_share, max(lateness) AS max_lateness_ms
FROM (SELECT *, unnest([0, 1000, 5000, 60000, 3600000]::BIGINT[]) AS delay_ms FROM behind)
GROUP BY log_partition, delay_ms
