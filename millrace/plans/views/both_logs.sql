-- The records of both logs.
SELECT 'change_log' AS source_log, * FROM change_log
UNION ALL
SELECT 'metric_log', * FROM metric_log
