-- uses: changes
-- The valid changes with their source time, which is null unless it is a real time in its pattern.
SELECT *,
       CASE WHEN regexp_full_match(op_ts, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                 AND op_ts NOT LIKE '0000%'
            THEN try_strptime(op_ts, '%Y-%m-%d %H:%M:%S')
       END AS committed_at
FROM changes
