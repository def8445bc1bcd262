-- uses: writes, key_groups
SELECT coalesce(current_key, w.row_key) AS row_key, qualifier,
       arg_max(cell_value, (log_time, seq)) AS cell_value,
       arg_max(w.row_key, (log_time, seq)) AS written_under
FROM writes w LEFT JOIN key_groups g ON g.row_key = w.row_key
WHERE qualifier <> 'seq_no'
GROUP BY 1, 2
