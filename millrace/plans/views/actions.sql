-- uses: changes
-- The index action of each change.
WITH listed AS (
    SELECT *, [f FOR f IN ['seq_no', 'is_hit', 'is_hit2'] IF op_type = 'I' OR map_contains(image, f)] AS fields
    FROM changes
)
SELECT log_partition, log_offset, seq, op_type, row_key AS doc_id,
       if(op_type = 'I', 'index', 'update') AS action,
       if(op_type = 'D', MAP {'DELETE_FLAG': 'true'}, map(fields, [coalesce(marked[f], '\N') FOR f IN fields])) AS doc
FROM listed
