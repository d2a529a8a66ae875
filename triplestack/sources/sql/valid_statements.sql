-- Valid N-Triples statements of triple_lines, terms as written; copies of a line once.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM triple_lines
    GROUP BY source_file, line_no
),
parsed AS (
    SELECT source_file, line_no,
           regexp_extract(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$', ['s', 'p', 'o']) AS t
    FROM lines
)
SELECT source_file, line_no, t.s AS subject, t.p AS property, t.o AS object
FROM parsed
WHERE t.s <> ''
