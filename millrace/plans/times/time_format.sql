SELECT log_partition, log_offset,
       strftime(utc, '%Y-%m-%d') AS day_dashed,
       strftime(utc, '%Y%m%d') AS day_compact,
       strftime(utc, '%Y%m%d%H%M%S') AS second_compact,
       strftime(utc, '%Y-%m-%d %H:%M:%S') AS second_dashed,
       strftime(utc, '%Y-%m-%d %H:%M:%S.0') AS second_dot_zero,
       strftime(utc, '%Y-%m-%d %H:%M') AS minute_dashed,
       strftime(utc, '%Y/%m/%d %H:%M:%S') AS second_slashed
FROM (SELECT *, log_time AT TIME ZONE 'UTC' AS utc FROM change_log)
