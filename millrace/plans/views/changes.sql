-- uses: judged
-- The valid changes, with their lineage fields.
SELECT *,
       MAP {
           'op_topic': topic,
           'op_key': decode(msg_key),
           'op_offset': log_offset::VARCHAR,
           'op_partition': log_partition::VARCHAR,
           'op_time': strftime(log_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
       } AS lineage
FROM judged
WHERE reject_reason IS NULL
