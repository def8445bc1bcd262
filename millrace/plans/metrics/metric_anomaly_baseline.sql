-- uses: timed_metrics
WITH observed AS (
    SELECT *, timestamp_op < epoch_ms(TIMESTAMP '2025-03-11') AS is_history
    FROM timed_metrics
    WHERE id <> '' AND num IS NOT NULL
), centers AS (
    SELECT id, median(num::DOUBLE) AS center FROM observed WHERE is_history GROUP BY id HAVING count(*) >= 5
), baselines AS (
    SELECT id, center, median(abs(num::DOUBLE - center)) AS spread
    FROM observed JOIN centers USING (id)
    WHERE is_history
    GROUP BY ALL
)
SELECT log_partition, log_offset, id, num, center, spread,
       0.6745::DOUBLE * (num::DOUBLE - center) / nullif(spread, 0) AS score,
       coalesce(abs(score) > 3.5, false) AS anomalous
FROM observed LEFT JOIN baselines USING (id)
WHERE NOT is_history
