-- uses: current_cells
WITH lines AS (
    SELECT arrival_no, string_split(rtrim(body, ','), ',') AS fields FROM student_lines
), versions AS (
    SELECT fields[1] AS row_key, unnest(['name', 'age']) AS qualifier, unnest(fields[2:3]) AS cell_value,
           true AS loaded, arrival_no
    FROM lines
    WHERE len(fields) >= 3 AND fields[1] <> ''
    UNION ALL
    SELECT row_key, qualifier, cell_value, false, 0 FROM current_cells WHERE cell_family = 'cf1'
)
SELECT DISTINCT ON (row_key, qualifier) row_key, qualifier, cell_value, loaded
FROM versions
ORDER BY loaded DESC, arrival_no DESC
