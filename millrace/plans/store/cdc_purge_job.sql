-- uses: changes, current_cells
WITH versions AS (
    SELECT row_key, count(*) AS versions, count(*) FILTER (cell_family = 'info') AS info_versions,
           max(written_at) FILTER (cell_family = 'info') AS last_written_at
    FROM (SELECT DISTINCT * FROM store_cells)
    GROUP BY ALL
), deletions AS (
    SELECT row_key, written_at AS deleted_at
    FROM current_cells
    WHERE cell_family = 'info' AND qualifier = 'DELETE_FLAG' AND cell_value = 'true'
), verdicts AS (
    SELECT *,
           CASE
               WHEN deleted_at IS NULL THEN 'not_deleted'
               WHEN last_written_at > deleted_at OR row_key IN (SELECT row_key FROM changes) THEN 'in_use'
               WHEN deleted_at >= TIMESTAMPTZ '2025-02-27 00:00:00+00' THEN 'too_recent'
               ELSE 'purged'
           END AS verdict
    FROM versions
    FULL JOIN (SELECT doc_id AS row_key, true AS is_indexed FROM index_docs) USING (row_key)
    LEFT JOIN deletions USING (row_key)
)
SELECT row_key, deleted_at, verdict,
       if(verdict = 'purged', info_versions, 0) AS versions_removed,
       coalesce(versions, 0) - versions_removed AS versions_left,
       is_indexed IS NOT NULL AND verdict <> 'purged' AS document_left
FROM verdicts
