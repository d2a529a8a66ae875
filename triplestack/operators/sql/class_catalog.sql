-- One catalog row per chosen class: storage name, subject count and sorted properties.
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
),
named AS (
    SELECT class, replace(replace(class, '/', '__'), '-', '@') AS s1
    FROM (SELECT DISTINCT class FROM chosen)
),
safe AS (
    SELECT class, s1, regexp_replace(s1, '[^A-Za-z0-9_.@#]', '_', 'g') AS s2 FROM named
),
names AS (
    SELECT class,
           CASE WHEN s2 <> s1 OR count(*) OVER (PARTITION BY lower(s2)) > 1
                THEN s2 || '_' || substr(sha256(class), 1, 8) ELSE s2 END AS table_name
    FROM safe
),
sizes AS (SELECT class, count(*) AS n_subjects FROM chosen GROUP BY class),
props AS (
    SELECT c.class, list_sort(list(DISTINCT f.property)) AS properties
    FROM facts f JOIN chosen c USING (subject)
    WHERE f.property IS NOT NULL
    GROUP BY c.class
)
SELECT n.class, n.table_name, s.n_subjects, coalesce(p.properties, []::VARCHAR[]) AS properties
FROM names n JOIN sizes s USING (class) LEFT JOIN props p USING (class)
