-- uses: changes, routed_failures
SELECT failure_id, log_partition, log_offset, row_key, op_type, source_table,
       (epoch_us(failed_at) - epoch_us(log_time)) // 1000 AS delay_ms, disposition
FROM routed_failures JOIN changes USING (log_partition, log_offset)
WHERE epoch_us(failed_at) - epoch_us(log_time) BETWEEN 0 AND 600000000
