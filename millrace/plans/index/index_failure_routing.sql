-- uses: routed_failures
SELECT failure_id, doc_id, log_partition, log_offset, disposition, cause_depth FROM routed_failures
