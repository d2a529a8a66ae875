-- Every distinct value of each class property of which some subject has several.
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
vals AS (
    SELECT DISTINCT c.class, f.property, f.subject, f.object
    FROM facts f JOIN chosen c USING (subject)
    WHERE f.property IS NOT NULL
),
several AS (
    SELECT DISTINCT class, property
    FROM (SELECT class, property, subject FROM vals GROUP BY ALL HAVING count(*) > 1)
)
SELECT class, property, 'ds:' || subject AS id, 'ds:' || v.object AS value, v.object = l.object AS is_last
FROM vals v JOIN several USING (class, property) JOIN lastv l USING (subject, property)
