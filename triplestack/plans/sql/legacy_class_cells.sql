-- Every property cell of every class table under the legacy term rules: split at single spaces, keep three tokens, clean whole tokens.
WITH lines AS (
    SELECT source_file, line_no, any_value(line) AS line
    FROM triple_lines
    GROUP BY source_file, line_no
),
tokens AS (
    SELECT source_file, line_no, string_split(rtrim(line, ' '), ' ') AS t
    FROM lines
    WHERE NOT regexp_matches(line, '^[ \t]*$') AND NOT regexp_matches(line, '^[ \t]*#')
),
facts AS (
    SELECT source_file, line_no,
           replace(replace(replace(t[1], '<', ''), '>', ''), 'http://', '') AS subject,
           CASE WHEN t[2] = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' THEN NULL
                ELSE replace(replace(replace(t[2], '<', ''), '>', ''), 'http://', '') END AS property,
           replace(replace(replace(t[3], '<', ''), '>', ''), 'http://', '') AS object
    FROM tokens
    WHERE len(t) >= 3
),
chosen AS (
    SELECT subject, coalesce(arg_max(object, {'f': source_file, 'n': line_no}) FILTER (WHERE property IS NULL), 'untyped') AS class
    FROM facts
    GROUP BY subject
),
lastv AS (
    SELECT subject, property, arg_max(object, {'f': source_file, 'n': line_no}) AS object
    FROM facts
    WHERE property IS NOT NULL
    GROUP BY subject, property
),
props AS (
    SELECT DISTINCT c.class, f.property
    FROM facts f JOIN chosen c USING (subject)
    WHERE f.property IS NOT NULL
)
SELECT c.class, 'ds:' || c.subject AS id, p.property, coalesce('ds:' || l.object, '') AS value
FROM chosen c
JOIN props p ON p.class = c.class
LEFT JOIN lastv l ON l.subject = c.subject AND l.property = p.property
