-- Lines of triple_lines that are neither blank, a comment, nor a valid statement; copies once.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line, any_value(arrived_at) AS arrived_at
    FROM triple_lines
    GROUP BY source_file, line_no
)
SELECT source_file, line_no, line, arrived_at
FROM lines
WHERE NOT regexp_matches(line, '^[ \t]*$')
  AND NOT regexp_matches(line, '^[ \t]*#')
  AND NOT regexp_matches(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$')
