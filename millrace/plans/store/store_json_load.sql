WITH members AS (
    SELECT arrival_no, student ->> 'sid' AS sid, student ->> 'name' AS name, student ->> 'sex' AS sex,
           coalesce(student ->> 'age', '0') AS age
    FROM (SELECT arrival_no, try_cast(body AS JSON) AS student FROM student_json)
), last_records AS (
    SELECT DISTINCT ON (sid) sid, name, sex, try_cast(age AS BIGINT) AS age
    FROM members m
    WHERE sid <> '' AND name IS NOT NULL AND sex IS NOT NULL
      AND regexp_full_match(m.age, '-?\d+') AND try_cast(m.age AS INTEGER) IS NOT NULL
    ORDER BY arrival_no DESC
)
SELECT sid AS row_key, unnest(['name', 'age', 'sex']) AS qualifier,
       unnest([hex(name), right(lpad(hex(age), 16, '0'), 8), hex(sex)]) AS value_hex
FROM last_records
