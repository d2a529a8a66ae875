-- Types of every resource: stated, above a stated type, or implied by the domains and ranges of its properties.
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
upward AS (
    SELECT class, ancestor FROM reach
    UNION
    SELECT object, object FROM ofacts
),
declared AS (
    SELECT DISTINCT property AS role, subject AS term, object AS class
    FROM ofacts
    WHERE property IN ('www.w3.org/2000/01/rdf-schema#domain', 'www.w3.org/2000/01/rdf-schema#range')
),
common AS (
    SELECT role, term, ancestor AS class
    FROM declared d JOIN upward u USING (class)
    GROUP BY role, term, ancestor
    HAVING count(DISTINCT d.class) = (SELECT count(*) FROM declared e WHERE e.role = d.role AND e.term = d.term)
),
every AS (
    SELECT subject AS resource, object AS class, true AS stated FROM facts WHERE property IS NULL
    UNION ALL
    SELECT f.subject, r.ancestor, false FROM facts f JOIN reach r ON f.object = r.class WHERE f.property IS NULL
    UNION ALL
    SELECT f.subject, c.class, false
    FROM facts f JOIN common c ON c.term = f.property AND c.role LIKE '%#domain'
    UNION ALL
    SELECT f.object, c.class, false
    FROM facts f JOIN common c ON c.term = f.property AND c.role LIKE '%#range'
    WHERE f.raw_object NOT LIKE '"%'
)
SELECT resource, class, bool_or(stated) AS stated
FROM every
GROUP BY resource, class
