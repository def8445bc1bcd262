-- uses: writes
WITH claims AS (
    SELECT log_partition, log_offset, row_key, seq,
           unnest(map_keys(before_image)) AS qualifier, unnest(map_values(before_image)) AS text
    FROM changes
    WHERE op_type <> 'I' AND before_image['seq_no'] = row_key
)
SELECT c.log_partition, c.log_offset, c.qualifier, c.row_key,
       if(regexp_full_match(coalesce(text, ''),
              '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*'),
          '\N', text) AS before_value,
       w.cell_value AS replica_value, w.log_offset AS written_offset
FROM claims c ASOF LEFT JOIN writes w ON w.row_key = c.row_key AND w.qualifier = c.qualifier AND w.seq < c.seq
WHERE coalesce(before_value <> w.cell_value, false)
