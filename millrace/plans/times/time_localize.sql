-- uses: metrics
WITH instants AS (
    SELECT *,
           CASE WHEN timestamp_op >= epoch_ms(TIMESTAMP '1902-01-01')
                 AND timestamp_op < epoch_ms(TIMESTAMP '9999-01-01')
                THEN make_timestamptz(timestamp_op * 1000)
           END AS instant
    FROM metrics
)
SELECT log_partition, log_offset, timestamp_op,
       strftime(instant AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S') AS default_local,
       strftime(instant AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S') AS named_local
FROM instants
