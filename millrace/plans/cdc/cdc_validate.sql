-- uses: judged
SELECT log_partition, log_offset, row_key, reject_reason FROM judged
