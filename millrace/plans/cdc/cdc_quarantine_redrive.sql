-- uses: judged
WITH operations AS (
    SELECT *, translate(trim(op_type, ' '), 'iud', 'IUD') AS op, json_extract(envelope, 'data') AS data
    FROM judged
    WHERE reject_reason IS NOT NULL
), images AS (
    SELECT *,
           coalesce(
               if(op = 'D', before_image, after_image),
               CASE WHEN json_type(data) = 'OBJECT' AND list_unique(json_keys(data)) = len(json_keys(data))
                    THEN json_transform(data, '"MAP(VARCHAR, VARCHAR)"')
               END
           ) AS found
    FROM operations
), keys AS (
    SELECT *, [k FOR k IN map_keys(found) IF lower(trim(k, ' ')) = 'seq_no'] AS alike FROM images
), verdicts AS (
    SELECT *,
           found[if(len(alike) = 1, alike[1], 'seq_no')] AS repaired_key,
           CASE WHEN reject_reason IN ('tombstone', 'malformed') THEN reject_reason
                WHEN coalesce(op, '') NOT IN ('I', 'U', 'D') THEN 'unknown_op'
                WHEN found IS NULL THEN 'no_image'
                WHEN coalesce(repaired_key, '') = '' THEN 'missing_key'
           END AS final_reason
    FROM keys
)
SELECT log_partition, log_offset, reject_reason AS first_reason, final_reason,
       if(final_reason IS NULL, op, NULL) AS op_type,
       if(final_reason IS NULL, repaired_key, NULL) AS row_key
FROM verdicts
