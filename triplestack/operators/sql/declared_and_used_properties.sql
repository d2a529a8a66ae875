-- Properties declared by the ontology versus used in the data.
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
           t.o AS raw_object
    FROM parsed
    WHERE t.s <> ''
),
olines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM ontology_lines
    GROUP BY source_file, line_no
),
oparsed AS (
    SELECT source_file, line_no,
           regexp_extract(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$', ['s', 'p', 'o']) AS t
    FROM olines
),
ofacts AS (
    SELECT source_file, line_no,
           replace(replace(replace(t.s, '<', ''), '>', ''), 'http://', '') AS subject,
           CASE WHEN t.p = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' THEN NULL
                ELSE replace(replace(replace(t.p, '<', ''), '>', ''), 'http://', '') END AS property,
           CASE WHEN t.o LIKE '"%'
                THEN regexp_extract(t.o, '^("(?:[^"\\]|\\.)*")', 1)
                     || replace(replace(replace(substr(t.o, length(regexp_extract(t.o, '^("(?:[^"\\]|\\.)*")', 1)) + 1), '<', ''), '>', ''), 'http://', '')
                ELSE replace(replace(replace(t.o, '<', ''), '>', ''), 'http://', '') END AS object,
           t.o AS raw_object
    FROM oparsed
    WHERE t.s <> ''
),
declared AS (
    SELECT subject AS property,
           count(DISTINCT object) FILTER (WHERE property = 'www.w3.org/2000/01/rdf-schema#domain') AS n_domains
    FROM ofacts
    WHERE property IN ('www.w3.org/2000/01/rdf-schema#domain', 'www.w3.org/2000/01/rdf-schema#range')
       OR (property IS NULL AND object IN ('www.w3.org/2002/07/owl#ObjectProperty', 'www.w3.org/2002/07/owl#DatatypeProperty'))
    GROUP BY subject
),
used AS (
    SELECT property, count(*) AS n_statements FROM facts WHERE property IS NOT NULL GROUP BY property
)
SELECT coalesce(u.property, d.property) AS property,
       CASE WHEN u.property IS NOT NULL AND d.property IS NOT NULL THEN 'both'
            WHEN u.property IS NOT NULL THEN 'data_only' ELSE 'ontology_only' END AS status,
       coalesce(u.n_statements, 0) AS n_statements,
       coalesce(d.n_domains, 0) AS n_domains
FROM used u FULL OUTER JOIN declared d ON u.property = d.property
