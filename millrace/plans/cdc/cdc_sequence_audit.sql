-- uses: changes
SELECT c.log_partition, c.log_offset, c.row_key,
       CASE coalesce(s.op_type, '-') || c.op_type
            WHEN '-U' THEN 'update_without_insert'
            WHEN '-D' THEN 'delete_without_insert'
            WHEN 'II' THEN 'insert_on_live'
            WHEN 'DI' THEN 'insert_after_delete'
            WHEN 'DU' THEN 'update_after_delete'
            WHEN 'DD' THEN 'repeated_delete'
       END AS finding,
       s.log_offset AS state_offset
FROM changes c ASOF LEFT JOIN (FROM changes WHERE op_type <> 'U') s ON s.row_key = c.row_key AND s.seq < c.seq
WHERE finding IS NOT NULL
