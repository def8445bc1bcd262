-- Every change record, decoded and judged up to its key. Numbers are quoted first to keep their spelling.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM change_log
), objects AS (
    SELECT * EXCLUDE (text),
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN
               replace(replace(
                   regexp_replace(text, '("(?:[^"\\]|\\.)*")|(-?\d[\d.eE+-]*)', '\1' || chr(1) || '\2' || chr(1), 'g'),
                   chr(1) || chr(1), ''), chr(1), '"')::JSON
           END AS object
    FROM texts
), readable AS (
    SELECT * EXCLUDE (object),
           CASE WHEN list_bool_and([
                    coalesce(json_type(image), 'NULL') = 'NULL'
                    OR (json_type(image) = 'OBJECT' AND list_unique(json_keys(image)) = len(json_keys(image)))
                    FOR image IN [json_extract(object, 'before'), json_extract(object, 'after')]
                ]) THEN object
           END AS envelope
    FROM objects
), members AS (
    SELECT *,
           envelope ->> 'table' AS source_table,
           envelope ->> 'op_type' AS op_type,
           envelope ->> 'op_ts' AS op_ts,
           envelope ->> 'current_ts' AS current_ts,
           envelope ->> 'pos' AS pos,
           json_transform(json_extract(envelope, 'before'), '"MAP(VARCHAR, VARCHAR)"') AS before_image,
           json_transform(json_extract(envelope, 'after'), '"MAP(VARCHAR, VARCHAR)"') AS after_image
    FROM readable
), imaged AS (
    SELECT *, CASE WHEN op_type = 'D' THEN before_image ELSE after_image END AS image FROM members
)
SELECT *,
       row_number() OVER (ORDER BY log_offset, log_partition) AS seq,
       CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS log_day,
       CASE WHEN regexp_full_match(pos, '[0-9]{1,38}') THEN pos::HUGEINT END AS source_pos,
       map(map_keys(image), [
           if(regexp_full_match(coalesce(v, ''),
                  '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*'),
              '\N', v)
           FOR v IN map_values(image)
       ]) AS marked,
       CASE WHEN payload IS NULL THEN 'tombstone'
            WHEN envelope IS NULL THEN 'malformed'
            WHEN coalesce(op_type, '') NOT IN ('I', 'U', 'D') THEN 'unknown_op'
            WHEN image IS NULL THEN 'no_image'
       END AS envelope_fault
FROM imaged
