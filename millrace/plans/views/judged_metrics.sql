-- Every metric record, decoded and judged. Numbers are quoted first to keep their spelling.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM metric_log
), objects AS (
    SELECT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN
               replace(replace(
                   regexp_replace(text, '("(?:[^"\\]|\\.)*")|(-?\d[\d.eE+-]*)', '\1' || chr(1) || '\2' || chr(1), 'g'),
                   chr(1) || chr(1), ''), chr(1), '"')::JSON
           END AS object
    FROM texts
), readable AS (
    SELECT *,
           CASE WHEN list_bool_and([
                    n IS NULL OR (regexp_full_match(n, '-?\d+') AND try_cast(n AS BIGINT) IS NOT NULL)
                    FOR n IN json_extract_string(object, ['num', 'timestampOp'])
                ]) THEN object
           END AS event
    FROM objects
)
SELECT log_partition, log_offset, topic, log_time,
       row_number() OVER (ORDER BY log_offset, log_partition) AS seq,
       event ->> 'id' AS id,
       (event ->> 'num')::BIGINT AS num,
       event ->> 'ts' AS ts,
       (event ->> 'timestampOp')::BIGINT AS timestamp_op,
       CASE WHEN payload IS NULL THEN 'tombstone' WHEN event IS NULL THEN 'malformed' END AS reject_reason
FROM readable
