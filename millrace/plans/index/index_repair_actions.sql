-- uses: current_cells, exported_documents
WITH stored AS (
    SELECT row_key AS doc_id, map_from_entries(list((qualifier, cell_value))) AS cells,
           ['seq_no', 'is_hit', 'is_hit2'] || if(cells['DELETE_FLAG'] IS NULL, [], ['DELETE_FLAG']) AS fields
    FROM current_cells
    WHERE cell_family = 'info'
    GROUP BY row_key
)
SELECT doc_id, if(cells IS NULL, 'delete', 'index') AS action,
       to_json(map(fields, [coalesce(cells[f], '\N') FOR f IN fields]))::VARCHAR AS doc_json,
       if(cells IS NULL OR doc IS NULL, 1, len([
           f FOR f IN ['seq_no', 'is_hit', 'is_hit2', 'DELETE_FLAG']
           IF coalesce(cells[f], '\N') <> coalesce(doc[f], '\N')
       ])) AS issues
FROM stored FULL JOIN exported_documents USING (doc_id)
WHERE issues > 0
