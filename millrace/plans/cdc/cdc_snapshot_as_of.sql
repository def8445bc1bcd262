-- uses: writes
SELECT row_key, qualifier,
       arg_max(cell_value, seq) FILTER (log_day < DATE '2025-03-10') AS past_value,
       arg_max(cell_value, seq) AS current_value,
       CASE WHEN past_value IS NULL THEN 'added'
            WHEN past_value = current_value THEN 'same'
            ELSE 'changed'
       END AS status
FROM writes
GROUP BY row_key, qualifier
