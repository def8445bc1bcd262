-- uses: actions
-- One row for each document field that each action writes.
SELECT doc_id, seq, log_partition, log_offset, action,
       unnest(map_keys(doc)) AS field, unnest(map_values(doc)) AS field_value
FROM actions
