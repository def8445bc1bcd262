-- uses: live_screenings
SELECT * FROM live_screenings
