-- A typed column proposal per class-table column from the datatypes of its last values.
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
),
props AS (
    SELECT DISTINCT c.class, f.property
    FROM facts f JOIN chosen c USING (subject)
    WHERE f.property IS NOT NULL
),
named AS (
    SELECT class, property,
           CASE WHEN lower(property) = 'id' OR count(*) OVER (PARTITION BY class, lower(property)) > 1
                THEN property || '_' || substr(sha256(property), 1, 8) ELSE property END AS column_name
    FROM props
),
typed AS (
    SELECT c.class, l.property,
           CASE WHEN l.object LIKE '"%' AND regexp_extract(l.object, '"\^\^([^"]*)$', 1) LIKE 'www.w3.org/2001/XMLSchema#%'
                THEN regexp_extract(regexp_extract(l.object, '"\^\^([^"]*)$', 1), '([^#]*)$', 1) END AS dt
    FROM lastv l JOIN chosen c USING (subject)
),
stats AS (
    SELECT class, property, count(*) AS n_values,
           CASE WHEN count(dt) = count(*) AND count(DISTINCT dt) = 1 THEN min(dt) END AS datatype
    FROM typed GROUP BY class, property
)
SELECT s.class, n.column_name, s.n_values, s.datatype,
       CASE s.datatype WHEN 'int' THEN 'int' WHEN 'gYear' THEN 'int' WHEN 'integer' THEN 'bigint'
            WHEN 'long' THEN 'bigint' WHEN 'decimal' THEN 'decimal(38,10)' WHEN 'boolean' THEN 'boolean'
            WHEN 'date' THEN 'date' ELSE 'string' END AS spark_type
FROM stats s JOIN named n USING (class, property)
