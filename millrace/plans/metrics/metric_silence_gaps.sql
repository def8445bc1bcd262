-- uses: timed_metrics
WITH steps AS (
    SELECT *, lead(timestamp_op) OVER (PARTITION BY id ORDER BY timestamp_op) AS next_ms,
           max(timestamp_op) OVER () AS newest_ms
    FROM (SELECT DISTINCT id, timestamp_op FROM timed_metrics WHERE id <> '')
)
SELECT id, make_timestamptz(timestamp_op * 1000) AS silent_from, make_timestamptz(next_ms * 1000) AS resumed_at,
       coalesce(next_ms, newest_ms) - timestamp_op AS gap_ms
FROM steps
WHERE gap_ms > 6 * 3600 * 1000
