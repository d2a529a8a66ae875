-- Stops, routes and accessible stops of each operator in each city, with totals.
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
), chosen AS (
    SELECT subject, coalesce(arg_max(object, {'f': source_file, 'n': line_no}) FILTER (WHERE property IS NULL), 'untyped') AS class
    FROM facts
    GROUP BY subject
), lastv AS (
    SELECT subject, property, arg_max(object, {'f': source_file, 'n': line_no}) AS object
    FROM facts
    WHERE property IS NOT NULL
    GROUP BY subject, property
),
served AS (
    SELECT o.subject AS operator, c.subject AS city, s.subject AS stop, r.subject AS route,
           regexp_extract(w.object, '^"((?:[^"\\]|\\.)*)"', 1) = 'true' AS accessible
    FROM chosen s
    JOIN facts sc ON sc.subject = s.subject AND sc.property = 'geo.example.org/ont/locatedIn'
    JOIN chosen c ON c.subject = sc.object AND c.class = 'geo.example.org/ont/City'
    JOIN facts sr ON sr.subject = s.subject AND sr.property = 'geo.example.org/ont/servedBy'
    JOIN chosen r ON r.subject = sr.object AND r.class = 'geo.example.org/ont/Route'
    JOIN facts ro ON ro.subject = r.subject AND ro.property = 'geo.example.org/ont/operatedBy'
    JOIN chosen o ON o.subject = ro.object AND o.class = 'geo.example.org/ont/Operator'
    LEFT JOIN lastv w ON w.subject = s.subject AND w.property = 'geo.example.org/ont/wheelchair'
    WHERE s.class IN ('geo.example.org/ont/Bus-Stop', 'geo.example.org/ont/Tram-Stop')
)
SELECT operator, city, count(DISTINCT stop) AS n_stops, count(DISTINCT route) AS n_routes,
       count(DISTINCT stop) FILTER (WHERE accessible) AS n_accessible
FROM served
GROUP BY CUBE (operator, city)
