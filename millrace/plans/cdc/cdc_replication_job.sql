-- uses: writes, index_fields
SELECT 'store' AS target, row_key AS entry, qualifier AS field, arg_max(cell_value, seq) AS field_value
FROM writes
GROUP BY ALL
UNION ALL
SELECT 'index', doc_id, field, field_value FROM index_fields
UNION ALL
SELECT 'changelog', log_partition || ':' || log_offset, unnest(map_keys(record)), unnest(map_values(record))
FROM (SELECT *, map_concat(written, lineage) AS record FROM changes)
