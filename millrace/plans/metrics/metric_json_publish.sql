-- uses: metrics
SELECT NULL::VARCHAR AS record_key,
       '{' || concat_ws(',', '"id":' || to_json(id), '"timestampOp":' || timestamp_op, '"num":' || next_num,
                        '"ts":' || to_json(ts)) || '}' AS record_json
FROM metrics
