-- uses: current_cells
WITH marked AS (
    SELECT row_key, qualifier,
           if(regexp_full_match(cell_value,
                  '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*'),
              '\N', cell_value) AS cell_value
    FROM current_cells
    WHERE cell_family = 'info'
), stored AS (
    SELECT row_key, map_from_entries(list((qualifier, cell_value))) AS cells,
           ['seq_no', 'is_hit', 'is_hit2', 'stage'] || if(cells['DELETE_FLAG'] = 'true', ['DELETE_FLAG'], []) AS fields
    FROM marked
    GROUP BY row_key
)
SELECT row_key AS doc_id, to_json(map(fields, [coalesce(cells[f], '\N') FOR f IN fields]))::VARCHAR AS doc_json
FROM stored
