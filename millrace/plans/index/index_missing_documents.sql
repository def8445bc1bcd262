-- uses: actions
SELECT log_partition, log_offset, doc_id, op_type, bool_or(op_type = 'I') OVER (PARTITION BY doc_id) AS inserted_later
FROM actions ANTI JOIN index_docs USING (doc_id)
QUALIFY NOT bool_or(op_type = 'I') OVER (PARTITION BY doc_id ORDER BY seq)
