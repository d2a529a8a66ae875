-- Raw statements found on two or more distinct lines, with line and file counts.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM triple_lines
    GROUP BY source_file, line_no
),
parsed AS (
    SELECT source_file,
           regexp_extract(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$', ['s', 'p', 'o']) AS t
    FROM lines
)
SELECT t.s AS subject, t.p AS property, t.o AS object,
       count(*) AS n_lines, count(DISTINCT source_file) AS n_files
FROM parsed
WHERE t.s <> ''
GROUP BY t.s, t.p, t.o
HAVING count(*) >= 2
