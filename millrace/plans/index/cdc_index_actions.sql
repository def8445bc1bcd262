-- uses: actions
SELECT log_partition, log_offset, doc_id, action, to_json(doc)::VARCHAR AS doc_json FROM actions
