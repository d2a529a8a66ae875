-- Rows of route_labels after relocation: the route number and label rows alone.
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
), chosen AS (
    SELECT subject, coalesce(arg_max(object, {'f': source_file, 'n': line_no}) FILTER (WHERE property IS NULL), 'untyped') AS class
    FROM facts
    GROUP BY subject
), lastv AS (
    SELECT subject, property, arg_max(object, {'f': source_file, 'n': line_no}) AS object
    FROM facts
    WHERE property IS NOT NULL
    GROUP BY subject, property
), routes AS (
    SELECT CAST(regexp_extract(n.object, '^"((?:[^"\\]|\\.)*)"', 1) AS INTEGER) AS id,
           CASE WHEN lbl.object LIKE '"%' THEN regexp_extract(lbl.object, '^"((?:[^"\\]|\\.)*)"', 1) END AS name
    FROM chosen c
    JOIN lastv n ON n.subject = c.subject AND n.property = 'geo.example.org/ont/routeNumber'
    LEFT JOIN lastv lbl ON lbl.subject = c.subject AND lbl.property = 'www.w3.org/2000/01/rdf-schema#label'
    WHERE c.class = 'geo.example.org/ont/Route'
      AND n.object LIKE '"%' AND regexp_matches(regexp_extract(n.object, '^"((?:[^"\\]|\\.)*)"', 1), '^[0-9]+$')
)
SELECT id, name FROM routes
