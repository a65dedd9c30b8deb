"""Equivalent DuckDB SQL for the load jobs, over views named after the input tables."""

ARTICLE_DUMP_LOAD = """
WITH marked AS (SELECT *, instr(line, '</title><text>') AS mark FROM article_lines),
checked AS (
    SELECT *, CASE WHEN mark = 0 THEN 'no_mark'
                   WHEN mark - 1 < 14 THEN 'short_head'
                   WHEN length(line) - (mark + 13) < 16 THEN 'short_tail' END AS problem
    FROM marked
)
SELECT line_id,
       CASE WHEN problem IS NULL THEN substr(line, 15, mark - 15) END AS title,
       CASE WHEN problem IS NULL THEN substr(line, mark + 14, length(line) - mark - 29) END AS text,
       problem
FROM checked
"""

POSTING_FILE_LOAD = """
WITH split AS (SELECT line_id, string_split(line, ',') AS f FROM posting_lines),
numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS BIGINT) END
               FOR v IN f[1:5]] AS n
    FROM split
),
checked AS (
    SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                   WHEN try_cast(n[1] AS INT) IS NULL OR n[2] IS NULL
                     OR (n[3] IS NULL AND f[3] <> '') OR (n[4] IS NULL AND f[4] <> '')
                     OR try_cast(n[5] AS INT) IS NULL THEN 'bad_integer' END AS problem
    FROM numbers
)
SELECT line_id, n[1]::INT AS posting_type, n[2] AS id, n[3] AS accepted_answer, n[4] AS parent_id,
       n[5]::INT AS score, nullif(f[6], '') AS tag, problem
FROM checked WHERE problem IS NULL
UNION ALL BY NAME
SELECT line_id, problem FROM checked WHERE problem IS NOT NULL
"""

# Shared CTEs: the header columns, the data lines, and one row per data line and column.
CELLS = r"""
header AS (
    SELECT string_split(min(line), ',') AS names
    FROM survey_lines WHERE starts_with(line, 'case_id,')
),
data_lines AS (
    SELECT line_id, string_split(line, ',') AS f
    FROM survey_lines WHERE line <> '' AND NOT starts_with(line, 'case_id,')
),
written AS (
    SELECT line_id, len(f) = len(names) AS is_complete,
           unnest(range(1, len(names) + 1))::INT AS column_pos, unnest(names) AS column_name,
           nullif(unnest(f[1:len(names)]), '') AS field
    FROM data_lines, header
),
cells AS (
    SELECT *, regexp_full_match(field, '[+-]?[0-9]+') AS is_integer,
           regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?') AS is_numeric
    FROM written
)"""

SURVEY_FILE_LOAD = f"""
WITH {CELLS},
good AS (
    SELECT max(field) FILTER (column_pos = 1) AS case_id, line_id,
           max(try_cast(field AS DOUBLE)) FILTER (column_name = 'telfs') AS telfs,
           max(try_cast(field AS DOUBLE)) FILTER (column_name = 'tesex') AS tesex,
           max(try_cast(field AS DOUBLE)) FILTER (column_name = 'teage') AS teage,
           coalesce(sum(try_cast(field AS DOUBLE))
               FILTER (regexp_full_match(column_name, 't[0-9]{{6}}')), 0) AS total_minutes,
           count(*) FILTER (field IS NULL)::INT AS null_fields
    FROM cells
    WHERE is_complete
    GROUP BY line_id
    HAVING case_id IS NOT NULL AND count(*) FILTER (column_pos > 1 AND NOT is_numeric) = 0
)
SELECT * FROM good QUALIFY line_id = max(line_id) OVER (PARTITION BY case_id)
"""

SURVEY_SCHEMA_INFERENCE = f"""
WITH {CELLS}
SELECT column_pos, column_name,
       CASE count(field)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(field AS INT)) FILTER (is_integer) THEN 'int'
            WHEN count(try_cast(field AS BIGINT)) FILTER (is_integer) THEN 'bigint'
            WHEN count(*) FILTER (is_numeric) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) - count(field) AS null_values
FROM cells
GROUP BY column_pos, column_name
"""
