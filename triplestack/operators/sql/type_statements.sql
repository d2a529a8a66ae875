-- Class memberships: rdf:type statements with cleaned subject and class.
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
SELECT source_file, line_no,
       replace(replace(replace(t.s, '<', ''), '>', ''), 'http://', '') AS subject,
       replace(replace(replace(t.o, '<', ''), '>', ''), 'http://', '') AS class
FROM parsed
WHERE t.s <> '' AND t.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
