-- uses: judged
SELECT date_trunc('hour', log_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, source_table,
       count(row_key) FILTER (op_type = 'I') AS inserts,
       count(row_key) FILTER (op_type = 'U') AS updates,
       count(row_key) FILTER (op_type = 'D') AS deletes,
       count(reject_reason) AS rejected,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM judged
GROUP BY ALL
