-- uses: changes
SELECT log_partition, log_offset, written['seq_no'] AS record_key,
       to_json(map_from_entries(list_sort(map_entries(map_concat(written, lineage)))))::VARCHAR AS record_json
FROM changes
