-- uses: changes
-- The screenings that aren't deleted, typed.
WITH own AS (
    SELECT *,
           max(seq) FILTER (op_type = 'I') OVER (PARTITION BY row_key) AS inserted,
           max(seq) FILTER (op_type = 'D') OVER (PARTITION BY row_key) AS deleted
    FROM changes
    WHERE source_table = 'RISK.SCREENING'
), cells AS (
    SELECT row_key, seq, unnest(map_keys(marked)) AS name, unnest(map_values(marked)) AS text
    FROM own
    WHERE (deleted IS NULL OR inserted > deleted) AND seq >= coalesce(inserted, 0)
), whole AS (
    SELECT row_key, map(list(name), list(nullif(text, '\N'))) AS r
    FROM (SELECT row_key, name, arg_max(text, seq) AS text FROM cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT row_key, r['branch'] AS branch, r['holder'] AS holder,
       CASE WHEN regexp_full_match(r['amount'], '-?\d{1,27}(\.\d{1,3})?')
            THEN r['amount']::DECIMAL(30, 3)
       END AS amount,
       r['stage'] AS stage, r['is_hit'] AS is_hit, r['is_hit2'] AS is_hit2,
       CASE WHEN regexp_full_match(r['opened_on'], '\d{4}-\d\d?-\d\d?') AND r['opened_on'] NOT LIKE '0000%'
            THEN try_cast(r['opened_on'] AS DATE)
       END AS opened_on
FROM whole
