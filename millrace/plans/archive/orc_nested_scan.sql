WITH hops AS (
    SELECT archive_id, 'hops[' || generate_subscripts(hops, 1) - 1 || ']' AS path, unnest(hops) AS hop FROM archive_rows
), containers AS (
    SELECT archive_id, 'origin' AS path, if(origin IS NULL, NULL, 2) AS size FROM archive_rows
    UNION ALL SELECT archive_id, 'rule_codes', len(rule_codes) FROM archive_rows
    UNION ALL SELECT archive_id, 'tallies', cardinality(tallies) FROM archive_rows
    UNION ALL SELECT archive_id, 'hops', len(hops) FROM archive_rows
    UNION ALL SELECT archive_id, path, if(hop IS NULL, NULL, 2) FROM hops
    UNION ALL SELECT archive_id, path || '.waits', len(hop.waits) FROM hops WHERE hop IS NOT NULL
), scalars AS (
    SELECT archive_id, 'origin.branch' AS path, origin.branch AS text FROM archive_rows WHERE origin IS NOT NULL
    UNION ALL SELECT archive_id, 'origin.desk', origin.desk::VARCHAR FROM archive_rows WHERE origin IS NOT NULL
    UNION ALL
    SELECT archive_id, 'rule_codes[' || generate_subscripts(rule_codes, 1) - 1 || ']', unnest(rule_codes)::VARCHAR
    FROM archive_rows
    UNION ALL
    SELECT archive_id, 'tallies[' || unnest(map_keys(tallies)) || ']', unnest(map_values(tallies))::VARCHAR
    FROM archive_rows
    UNION ALL SELECT archive_id, path || '.branch', hop.branch FROM hops WHERE hop IS NOT NULL
    UNION ALL
    SELECT archive_id, path || '.waits[' || generate_subscripts(hop.waits, 1) - 1 || ']', unnest(hop.waits)::VARCHAR
    FROM hops
)
SELECT archive_id, path AS leaf_path, if(text IS NULL, 'null', 'value') AS leaf_kind, text AS leaf_text FROM scalars
UNION ALL
SELECT archive_id, path, if(size IS NULL, 'null', 'empty'), NULL FROM containers WHERE coalesce(size, 0) = 0
