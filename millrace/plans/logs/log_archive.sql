-- uses: both_logs
SELECT source_log, topic, CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS log_day, log_partition,
       count(*) AS records, count(*) - count(payload) AS tombstones, count(*) - count(msg_key) AS unkeyed,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM both_logs
GROUP BY ALL
