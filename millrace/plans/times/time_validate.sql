-- uses: commit_times
SELECT log_partition, log_offset, op_ts, committed_at IS NOT NULL AS op_ts_valid, image['opened_on'] AS opened_on,
       CASE WHEN map_contains(image, 'opened_on') THEN
           try_cast(opened_on AS DATE) IS NOT NULL
           AND regexp_full_match(opened_on, '\d{4}-\d\d?-\d\d?') AND opened_on NOT LIKE '0000%'
       END AS opened_on_valid
FROM commit_times
