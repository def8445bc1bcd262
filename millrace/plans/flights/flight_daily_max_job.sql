-- uses: timed_reports
SELECT flight, flight_day::TIMESTAMP AT TIME ZONE 'UTC' AS w_start, max(altitude) AS max_altitude
FROM timed_reports
WHERE altitude <> ''
GROUP BY ALL
