-- Statements per raw subject term, with and without rdf:type assertions; copies of a line once.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM triple_lines
    GROUP BY source_file, line_no
),
parsed AS (
    SELECT regexp_extract(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$', ['s', 'p', 'o']) AS t
    FROM lines
)
SELECT t.s AS subject,
       count(*) AS n_statements,
       count(*) FILTER (WHERE t.p <> '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') AS n_data
FROM parsed
WHERE t.s <> ''
GROUP BY t.s
