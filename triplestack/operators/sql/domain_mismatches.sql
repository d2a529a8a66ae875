-- (class, property) pairs whose class is not within any declared rdfs:domain of the property.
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
                ELSE replace(replace(replace(t.o, '<', ''), '>', ''), 'http://', '') END AS object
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
                ELSE replace(replace(replace(t.o, '<', ''), '>', ''), 'http://', '') END AS object
    FROM oparsed
    WHERE t.s <> ''
), chosen AS (
    SELECT subject, coalesce(arg_max(object, {'f': source_file, 'n': line_no}) FILTER (WHERE property IS NULL), 'untyped') AS class
    FROM facts
    GROUP BY subject
), edges AS (
    SELECT DISTINCT subject AS class, object AS parent
    FROM ofacts
    WHERE property = 'www.w3.org/2000/01/rdf-schema#subClassOf'
),
reach AS (
    WITH RECURSIVE r(class, ancestor, distance) AS (
        SELECT class, parent, 1 FROM edges
        UNION
        SELECT r.class, e.parent, r.distance + 1
        FROM r JOIN edges e ON r.ancestor = e.class
        WHERE r.distance < (SELECT count(*) FROM edges)
    )
    SELECT DISTINCT class, ancestor FROM r
),
per_class AS (
    SELECT c.class, f.property, count(*) AS n_statements, count(DISTINCT f.subject) AS n_subjects
    FROM facts f JOIN chosen c USING (subject)
    WHERE f.property IS NOT NULL
    GROUP BY 1, 2
),
domains AS (
    SELECT DISTINCT subject AS property, object AS domain
    FROM ofacts WHERE property = 'www.w3.org/2000/01/rdf-schema#domain'
)
SELECT p.class, p.property, p.n_statements, p.n_subjects
FROM per_class p
WHERE p.property IN (SELECT property FROM domains)
  AND NOT EXISTS (
      SELECT 1 FROM domains d
      WHERE d.property = p.property
        AND (d.domain = p.class OR EXISTS (SELECT 1 FROM reach r WHERE r.class = p.class AND r.ancestor = d.domain))
  )
