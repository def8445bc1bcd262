-- The score goes through a double because arg_max drops the sign of a float's -0.0.
SELECT seq_no AS row_key, seq_no,
       arg_max(attempts, archive_id) AS attempts, arg_max(bytes_read, archive_id) AS bytes_read,
       arg_max(score::DOUBLE, archive_id)::FLOAT AS score, arg_max(exposure, archive_id) AS exposure,
       arg_max(remark, archive_id) AS remark
FROM archive_rows
WHERE seq_no <> ''
GROUP BY seq_no
