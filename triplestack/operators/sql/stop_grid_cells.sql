-- Bus and tram stops per 0.1-degree cell of their last decimal coordinates.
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
           t.p AS raw_property,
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
coords AS (
    SELECT c.class,
           max(CASE WHEN l.property = 'geo.example.org/ont/lat' AND l.object LIKE '"%'
                    THEN regexp_extract(l.object, '^"((?:[^"\\]|\\.)*)"', 1) END) AS lat,
           max(CASE WHEN l.property = 'geo.example.org/ont/lon' AND l.object LIKE '"%'
                    THEN regexp_extract(l.object, '^"((?:[^"\\]|\\.)*)"', 1) END) AS lon
    FROM chosen c JOIN lastv l USING (subject)
    WHERE c.class IN ('geo.example.org/ont/Bus-Stop', 'geo.example.org/ont/Tram-Stop')
    GROUP BY c.subject, c.class
)
SELECT class,
       CAST(floor(CAST(lat AS DECIMAL(38, 18)) * 10) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(lon AS DECIMAL(38, 18)) * 10) AS INTEGER) AS lon_cell,
       count(*) AS n_stops
FROM coords
WHERE regexp_matches(lat, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND regexp_matches(lon, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
GROUP BY 1, 2, 3
