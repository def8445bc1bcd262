-- uses: key_groups
SELECT *, row_key <> current_key AS stale FROM key_groups
