-- uses: changes
SELECT log_partition, log_offset, row_key, op_type, source_pos::VARCHAR AS source_pos
FROM changes c
QUALIFY c.source_pos IS NULL OR log_offset = min(log_offset) OVER (PARTITION BY log_partition, row_key, c.source_pos)
