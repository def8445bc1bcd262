-- uses: metrics
WITH cells AS (
    SELECT id, seq, unnest(['id', 'num', 'ts', 'timestampOp']) AS qualifier,
           unnest([hex(id), lpad(hex(next_num), 16, '0'), hex(ts), lpad(hex(timestamp_op), 16, '0')]) AS content
    FROM metrics
    WHERE id <> ''
)
SELECT 'store' AS target, id, qualifier, arg_max(content, seq) AS content
FROM cells
WHERE cells.content IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'index', id, NULL, json_object('id', id, 'num', next_num)::VARCHAR FROM metrics WHERE id <> ''
