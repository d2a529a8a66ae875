-- Every class's ancestors through rdfs:subClassOf with the least number of steps; cycles end by a step bound.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM ontology_lines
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
), edges AS (
    SELECT DISTINCT subject AS class, object AS parent
    FROM facts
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
    SELECT * FROM r
)
SELECT class, ancestor, CAST(min(distance) AS INTEGER) AS distance
FROM reach
GROUP BY class, ancestor
