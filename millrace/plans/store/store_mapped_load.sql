-- uses: metrics
WITH last_rows AS (
    SELECT DISTINCT ON (id) id, num, ts FROM metrics WHERE id <> '' AND ts IS NOT NULL ORDER BY seq DESC
)
SELECT id AS row_key, unnest(['name', 'age']) AS qualifier,
       unnest([lpad(hex(coalesce(num, 0)), 16, '0'), hex(ts)]) AS value_hex
FROM last_rows
