-- Per raw property term, its raw rdfs:domain objects sorted by code point, repeats kept.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM ontology_lines
    GROUP BY source_file, line_no
),
parsed AS (
    SELECT regexp_extract(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$', ['s', 'p', 'o']) AS t
    FROM lines
)
SELECT t.s AS property, list_sort(list(t.o)) AS domains
FROM parsed
WHERE t.s <> '' AND t.p = '<http://www.w3.org/2000/01/rdf-schema#domain>'
GROUP BY t.s
