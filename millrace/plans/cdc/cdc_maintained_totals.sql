-- uses: live_screenings
SELECT branch, stage, count(*) AS live_rows, count(*) FILTER (is_hit = 'Y') AS hits, sum(amount) AS amount_total
FROM live_screenings
GROUP BY ALL
