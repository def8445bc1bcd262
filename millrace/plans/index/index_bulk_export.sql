-- uses: actions
SELECT log_partition, log_offset, earlier // 40 AS request_no, (earlier % 40)::INTEGER AS request_position,
       '{"' || action || '":{"_index":"test_index","_id":' || to_json(doc_id) || '}}' AS action_line,
       if(action = 'index', to_json(doc)::VARCHAR, '{"doc":' || to_json(doc) || '}') AS body_line
FROM (SELECT *, row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) - 1 AS earlier FROM actions)
