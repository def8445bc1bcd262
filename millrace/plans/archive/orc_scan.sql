SELECT archive_id, fee, checked_at, booked_on, remark, hex(digest) AS digest_hex, exposure, score,
       bytes_read, attempts, rule_count, risk_band, flagged
FROM archive_rows
