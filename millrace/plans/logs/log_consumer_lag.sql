-- uses: both_logs, group_positions
SELECT p.*, count(log_offset) AS lag_records, coalesce(sum(octet_length(payload)), 0)::BIGINT AS lag_bytes,
       min(log_time) AS oldest_unread
FROM group_positions p
LEFT JOIN both_logs l ON l.topic = p.topic AND l.log_partition = p.log_partition AND log_offset >= next_offset
GROUP BY ALL
