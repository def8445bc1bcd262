-- uses: routed
SELECT target_name, row_key, to_json(source_key)::VARCHAR AS key_json, count(*) AS changes,
       count(*) OVER (PARTITION BY target_name, row_key) AS colliding_keys
FROM routed
GROUP BY target_name, row_key, source_key
QUALIFY colliding_keys > 1
