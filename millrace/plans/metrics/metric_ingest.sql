-- uses: judged_metrics
SELECT log_partition, log_offset, id, num, ts, timestamp_op, reject_reason FROM judged_metrics
