-- Headerless stop-code text under plain/: first field as written, the others trimmed of spaces.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM csv_lines
    WHERE source_file LIKE 'plain/%'
    GROUP BY source_file, line_no
)
SELECT source_file, line_no,
       string_split(line, ',')[1] AS code,
       CASE WHEN len(string_split(line, ',')) >= 2 THEN trim(string_split(line, ',')[2]) END AS place,
       CASE WHEN len(string_split(line, ',')) >= 3 THEN trim(string_split(line, ',')[3]) END AS zone
FROM lines
WHERE NOT regexp_matches(line, '^[ \t]*$')
