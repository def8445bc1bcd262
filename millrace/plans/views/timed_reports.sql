-- The flight reports that have a time, with their altitude as a number.
SELECT *,
       CAST(timestamp_verbose AT TIME ZONE 'UTC' AS DATE) AS flight_day,
       CASE WHEN regexp_full_match(altitude, ' *-?\d{1,9} *') THEN altitude::INTEGER END AS feet
FROM flight_reports
WHERE timestamp_verbose IS NOT NULL
