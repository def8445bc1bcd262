-- uses: timed_reports
SELECT flight, flight_day, max(feet) AS max_altitude,
       first(timestamp_verbose ORDER BY feet DESC, timestamp_verbose) FILTER (feet IS NOT NULL) AS reached_at,
       count(*) AS reports, count(*) - count(feet) AS unreadable
FROM (SELECT DISTINCT * FROM timed_reports WHERE altitude <> '')
GROUP BY ALL
