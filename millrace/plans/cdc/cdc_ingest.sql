-- uses: envelopes
SELECT log_partition, log_offset, topic, log_time, decode(msg_key) AS msg_key,
       source_table, op_type, op_ts, current_ts, pos,
       to_json(map_from_entries(list_sort(map_entries(before_image))))::VARCHAR AS before_json,
       to_json(map_from_entries(list_sort(map_entries(after_image))))::VARCHAR AS after_json
FROM envelopes
WHERE envelope IS NOT NULL
