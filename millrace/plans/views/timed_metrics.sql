-- uses: metrics
-- The metrics whose own time is in the years 2000 to 2099.
SELECT *
FROM metrics
WHERE timestamp_op >= epoch_ms(TIMESTAMP '2000-01-01') AND timestamp_op < epoch_ms(TIMESTAMP '2100-01-01')
