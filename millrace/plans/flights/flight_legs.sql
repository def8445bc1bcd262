-- uses: timed_reports
WITH steps AS (
    SELECT *, epoch_us(timestamp_verbose) - lag(epoch_us(timestamp_verbose)) OVER in_time AS gap_us
    FROM timed_reports
    WHERE icao <> ''
    WINDOW in_time AS (PARTITION BY icao ORDER BY timestamp_verbose)
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 1800000000) OVER (PARTITION BY icao ORDER BY timestamp_verbose) AS leg_no
    FROM steps
)
SELECT icao, min(timestamp_verbose) AS leg_start, max(timestamp_verbose) AS leg_end,
       count(*) AS reports, max(feet) AS max_altitude
FROM numbered
GROUP BY icao, leg_no
