-- uses: changes
SELECT row_key, count(*) AS changes, count(DISTINCT log_partition) AS partition_count,
       count(*) FILTER (source_pos < reached) AS out_of_order,
       count(*) FILTER (source_pos IS NULL) AS without_pos
FROM (SELECT *, max(source_pos) OVER (PARTITION BY row_key ORDER BY seq) AS reached FROM changes)
GROUP BY row_key
HAVING partition_count > 1 OR out_of_order > 0
