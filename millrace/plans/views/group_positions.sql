-- Each group's newest commit per partition.
SELECT DISTINCT ON (group_name, topic, log_partition) group_name, topic, log_partition, next_offset
FROM group_offsets
ORDER BY committed_at DESC, next_offset DESC
