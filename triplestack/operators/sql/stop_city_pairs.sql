-- Bus-Stop rows joined to City rows through the stop's last locatedIn link, with both labels.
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
)
SELECT 'ds:' || s.subject AS stop_id, coalesce('ds:' || sl.object, '') AS stop_label,
       'ds:' || c.subject AS city_id, coalesce('ds:' || cl.object, '') AS city_label
FROM chosen s
JOIN lastv li ON li.subject = s.subject AND li.property = 'geo.example.org/ont/locatedIn'
JOIN chosen c ON c.subject = li.object AND c.class = 'geo.example.org/ont/City'
LEFT JOIN lastv sl ON sl.subject = s.subject AND sl.property = 'www.w3.org/2000/01/rdf-schema#label'
LEFT JOIN lastv cl ON cl.subject = c.subject AND cl.property = 'www.w3.org/2000/01/rdf-schema#label'
WHERE s.class = 'geo.example.org/ont/Bus-Stop'
