SELECT flight, icao,
       epoch_ms(date_trunc('second', timestamp_verbose AT TIME ZONE 'UTC')) AS reported_ms,
       epoch_ms(date_trunc('second', received_at AT TIME ZONE 'UTC')) AS received_ms
FROM flight_reports
