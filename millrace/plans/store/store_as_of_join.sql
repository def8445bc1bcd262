WITH taken AS (
    SELECT archive_id, qualifier, arg_max(cell_value, written_at) AS cell_value, max(written_at) AS written_at
    FROM archive_rows JOIN store_cells ON row_key = seq_no AND written_at <= checked_at
    WHERE cell_family = 'info'
    GROUP BY ALL
), past_rows AS (
    SELECT archive_id, max(written_at) AS version_at,
           to_json(map_from_entries(list_sort(list((qualifier, cell_value)))))::VARCHAR AS row_json
    FROM taken
    GROUP BY ALL
)
SELECT archive_id, seq_no, checked_at, version_at, row_json FROM archive_rows LEFT JOIN past_rows USING (archive_id)
