-- uses: changes
-- One row for each cell that each change writes.
SELECT row_key, seq, log_partition, log_offset, log_time, log_day, source_pos,
       unnest(map_keys(written)) AS qualifier, unnest(map_values(written)) AS cell_value
FROM changes
