-- uses: actions, routed_failures
WITH retried AS (
    SELECT log_partition, log_offset, count(*) AS failures FROM routed_failures WHERE disposition = 'retry' GROUP BY ALL
)
SELECT log_partition, log_offset, doc_id, action, to_json(doc)::VARCHAR AS doc_json, failures,
       EXISTS (
           FROM actions later
           WHERE later.doc_id = own.doc_id AND later.seq > own.seq
             AND ('index' IN (own.action, later.action)
                  OR list_intersect(map_keys(own.doc), map_keys(later.doc)) NOT IN ([], ['seq_no']))
       ) AS stale
FROM actions own JOIN retried USING (log_partition, log_offset)
