-- Per cleaned property: kind of raw object and cleaned datatype, with statement and subject counts.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM triple_lines
    GROUP BY source_file, line_no
),
parsed AS (
    SELECT source_file, line_no,
           regexp_extract(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$', ['s', 'p', 'o']) AS t
    FROM lines
),
facts AS (
    SELECT source_file, line_no,
           replace(replace(replace(t.s, '<', ''), '>', ''), 'http://', '') AS subject,
           CASE WHEN t.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' THEN NULL
                ELSE replace(replace(replace(t.p, '<', ''), '>', ''), 'http://', '') END AS property,
           CASE WHEN t.o LIKE '"%'
                THEN regexp_extract(t.o, '^("(?:[^"\\]|\\.)*")', 1)
                     || replace(replace(replace(substr(t.o, length(regexp_extract(t.o, '^("(?:[^"\\]|\\.)*")', 1)) + 1), '<', ''), '>', ''), 'http://', '')
                ELSE replace(replace(replace(t.o, '<', ''), '>', ''), 'http://', '') END AS object,
           t.s AS raw_subject,
           t.o AS raw_object
    FROM parsed
    WHERE t.s <> ''
)
SELECT property, kind, datatype, count(*) AS n_statements, count(DISTINCT raw_subject) AS n_subjects
FROM (
    SELECT property, raw_subject,
           CASE WHEN raw_object LIKE '<%' THEN 'iri'
                WHEN raw_object LIKE '\_:%' ESCAPE '\' THEN 'blank'
                WHEN regexp_matches(raw_object, '"@[A-Za-z0-9-]+$') THEN 'lang'
                WHEN regexp_matches(raw_object, '"\^\^<[^>]*>$') THEN 'typed'
                ELSE 'plain' END AS kind,
           CASE WHEN raw_object LIKE '"%' AND regexp_matches(raw_object, '"\^\^<[^>]*>$')
                THEN replace(replace(replace(regexp_extract(raw_object, '"\^\^(<[^>]*>)$', 1), '<', ''), '>', ''), 'http://', '')
                ELSE '' END AS datatype
    FROM facts
    WHERE property IS NOT NULL
)
GROUP BY 1, 2, 3
