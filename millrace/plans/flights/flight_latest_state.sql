-- uses: timed_reports
SELECT icao, max(timestamp_verbose) AS last_seen,
       last(altitude ORDER BY timestamp_verbose, altitude) FILTER (altitude <> '') AS altitude,
       last(speed ORDER BY timestamp_verbose, speed) FILTER (speed <> '') AS speed,
       last(track ORDER BY timestamp_verbose, track) FILTER (track <> '') AS track,
       last(vr ORDER BY timestamp_verbose, vr) FILTER (vr <> '') AS vr,
       last(lat ORDER BY timestamp_verbose, lat, lon) FILTER (lat <> '' AND lon <> '') AS lat,
       last(lon ORDER BY timestamp_verbose, lat, lon) FILTER (lat <> '' AND lon <> '') AS lon
FROM timed_reports
WHERE icao <> ''
GROUP BY icao
