-- Each failed write once, with what to do about it.
WITH places AS (
    SELECT DISTINCT failure_id, failed_at, doc_id, log_partition, log_offset,
           list_position([c.kind FOR c IN causes], 'queue_rejected') AS rejected_at,
           list_position([c.kind FOR c IN causes], 'socket_timeout') AS timeout_at
    FROM index_failures
)
SELECT *,
       CASE WHEN rejected_at IS NOT NULL THEN 'retry'
            WHEN timeout_at IS NOT NULL THEN 'drop'
            ELSE 'fail'
       END AS disposition,
       (coalesce(rejected_at, timeout_at) - 1)::INTEGER AS cause_depth
FROM places
