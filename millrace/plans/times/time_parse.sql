-- uses: metrics
WITH patterns(pattern, shape) AS (
    VALUES ('yyyy-MM-dd', '\d{4}-\d\d?-\d\d?'),
           ('yyyyMMdd', '\d{8}'),
           ('yyyyMMddHHmmss', '\d{14}'),
           ('yyyy-MM-dd HH:mm:ss', '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'),
           ('yyyy-MM-dd HH:mm:ss.0', '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.0'),
           ('yyyy-MM-dd HH:mm', '\d{4}-\d\d?-\d\d? \d\d?:\d\d?'),
           ('yyyy/MM/dd HH:mm:ss', '\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?')
), outlines AS (
    SELECT outline, pattern
    FROM (SELECT DISTINCT regexp_replace(ts, '\d', '0', 'g') AS outline FROM metrics)
    JOIN patterns ON regexp_full_match(outline, shape)
), readings AS (
    SELECT *,
           CASE WHEN ts NOT LIKE '0000%' AND pattern IS NOT NULL THEN
               try_strptime(ts, ['%Y-%m-%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.0', '%Y-%m-%d %H:%M',
                                 '%Y/%m/%d %H:%M:%S', '%Y%m%d%H%M%S'])
           END AS utc
    FROM metrics LEFT JOIN outlines ON outline = regexp_replace(ts, '\d', '0', 'g')
)
SELECT log_partition, log_offset, ts, if(utc IS NULL, NULL, pattern) AS pattern,
       make_timestamptz(epoch_us(utc)) AS parsed_at, epoch_ms(utc) AS epoch_ms
FROM readings
