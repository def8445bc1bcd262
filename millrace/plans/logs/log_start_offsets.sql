-- uses: group_positions
SELECT log_partition, log_offset, topic, next_offset AS start_offset, log_time,
       decode(msg_key) AS msg_key, octet_length(payload) AS payload_bytes
FROM change_log JOIN group_positions USING (topic, log_partition)
WHERE group_name = 'replicator' AND log_offset >= next_offset
