-- uses: metrics
SELECT log_partition, log_offset, timestamp_op,
       max(timestamp_op) OVER (PARTITION BY log_partition ORDER BY log_offset) AS event_ms,
       try_cast(event_ms::HUGEINT - 5000 AS BIGINT) AS watermark_ms,
       event_ms > timestamp_op AS moved
FROM metrics
WHERE timestamp_op IS NOT NULL
