-- Per landed file: rows, copies beyond the first, and line kinds over distinct line numbers.
WITH per_line AS (
    SELECT source_file, line_no, count(*) AS copies, any_value(line) AS line,
           max(written_at) AS written_at, max(arrived_at) AS arrived_at
    FROM triple_lines
    GROUP BY source_file, line_no
),
kinds AS (
    SELECT *,
           CASE WHEN regexp_matches(line, '^[ \t]*$') THEN 'blank'
                WHEN regexp_matches(line, '^[ \t]*#') THEN 'comment'
                WHEN regexp_matches(line, '^[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.])[ \t]*(<[^>]*>)[ \t]*(<[^>]*>|_:[^\s<>"#]*[^\s<>"#.]|"(?:[^"\\]|\\.)*"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?)[ \t]*\.[ \t]*(?:#.*)?$') THEN 'statement'
                ELSE 'malformed' END AS kind
    FROM per_line
)
SELECT source_file,
       sum(copies)::BIGINT AS n_rows,
       sum(copies - 1)::BIGINT AS n_repeated,
       count(*) FILTER (WHERE kind = 'blank') AS n_blank,
       count(*) FILTER (WHERE kind = 'comment') AS n_comment,
       count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE kind = 'statement') AS n_statements,
       max(written_at) AS written_at,
       max(arrived_at) AS arrived_at
FROM kinds
GROUP BY source_file
