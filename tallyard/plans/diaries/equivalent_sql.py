"""DuckDB SQL equivalents of the time-use queries, over views named after the input tables."""

from tallyard.plans.loads.equivalent_sql import CELLS

# Patterns for the minute columns of each activity group.
_NEEDS_PATTERN = "^t(01|03|11|1801|1803)"
_WORK_PATTERN = "^t(05|1805)"
_OTHER_PATTERN = "^t(02|04|0[6-9]|10|1[2-6]|18[1-9]|180[^135])"
_CODED_WORK_PATTERN = "^t05"
_CODED_OTHER_PATTERN = "^t(02|04|0[6-9]|10|1[2-6]|18)"
_MINUTE_COLUMN_PATTERN = "^t[0-9]{6}$"

_LABELS = """
CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
     WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age"""


def _sum_minutes_sql(pattern: str) -> str:
    values = f"[*COLUMNS('{pattern}')]"
    return f"CASE WHEN list_count({values}) = len({values}) THEN list_sum({values}) END"


def _rounded_hours_sql(column: str, units_per_minute: int = 1) -> str:
    total = f"sum({column})"
    scaled_count = f"{units_per_minute}::HUGEINT * count({column})"
    return f"sign({total}) * ((abs({total}) + 3 * {scaled_count}) // (6 * {scaled_count})) / 10"


# Each employable diary row with its labels and its minutes per activity group.
SUMMARY = f"""
summary AS (
    SELECT case_id, survey_year, case_weight, {_LABELS},
           {_sum_minutes_sql(_NEEDS_PATTERN)} AS needs, {_sum_minutes_sql(_WORK_PATTERN)} AS work, {_sum_minutes_sql(_OTHER_PATTERN)} AS other,
           {_sum_minutes_sql(_CODED_WORK_PATTERN)} AS coded_work, {_sum_minutes_sql(_CODED_OTHER_PATTERN)} AS coded_other
    FROM diaries WHERE telfs <= 4
)"""

MEAN_HOURS = """
count(*) AS diaries, avg(needs) / 60 AS primary_needs, avg(work) / 60 AS work_activities,
avg(other) / 60 AS other_activities"""

# One row per diary row and minute column.
_ENTRIES = f"""
entries AS (
    SELECT case_id, telfs, tesex, teage, activity, minutes
    FROM diaries UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS('{_MINUTE_COLUMN_PATTERN}')))
)"""

_ROUNDED_REPORT = f"""
WITH {SUMMARY}
SELECT working, sex, age, {_rounded_hours_sql("needs")} AS primary_needs,
       {_rounded_hours_sql("work")} AS work_activities, {_rounded_hours_sql("other")} AS other_activities
FROM summary
GROUP BY ALL
"""

TIME_USE_REPORT_DESCENDING = f"""
SELECT *, row_number() OVER (ORDER BY working DESC, sex DESC, age DESC)::INT AS place
FROM ({_ROUNDED_REPORT})
"""

TIME_USE_REPORT_ASCENDING = f"""
SELECT *, row_number() OVER (ORDER BY working, sex, age)::INT AS place FROM ({_ROUNDED_REPORT})
"""


def _sum_millionths_sql(pattern: str) -> str:
    filter_clause = f"FILTER (regexp_matches(column_name, '{pattern}'))"
    total = f"sum((number * 1000000)::HUGEINT) {filter_clause}"
    return f"CASE WHEN bool_and(number IS NOT NULL) {filter_clause} THEN {total} END"


TIME_USE_REPORT_JOB = f"""
WITH {CELLS},
numbers AS (SELECT *, CASE WHEN is_numeric THEN field::DECIMAL(28, 6) END AS number FROM cells),
people AS (
    SELECT max(number) FILTER (column_name = 'telfs') AS telfs,
           max(number) FILTER (column_name = 'tesex') AS tesex,
           max(number) FILTER (column_name = 'teage') AS teage,
           {_sum_millionths_sql(_NEEDS_PATTERN)} AS needs, {_sum_millionths_sql(_CODED_WORK_PATTERN)} AS work,
           {_sum_millionths_sql(_CODED_OTHER_PATTERN)} AS other
    FROM numbers
    GROUP BY line_id
),
report AS (
    SELECT {_LABELS}, {_rounded_hours_sql("needs", 10**6)} AS primary_needs,
           {_rounded_hours_sql("work", 10**6)} AS work_activities,
           {_rounded_hours_sql("other", 10**6)} AS other_activities
    FROM people WHERE telfs <= 4
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY working, sex DESC, age DESC)::INT AS place FROM report
"""

TIME_USE_SUMMARY = f"""
WITH {SUMMARY}
SELECT case_id, working, sex, age, needs / 60 AS primary_needs, work / 60 AS work_activities,
       other / 60 AS other_activities
FROM summary
"""

TIME_USE_RULE_COMPARISON = f"""
WITH {SUMMARY}
SELECT working, sex, age, count(*) AS diaries,
       avg(coded_work) / 60 AS work_as_coded, avg(work) / 60 AS work_documented,
       avg(coded_other) / 60 AS other_as_coded, avg(other) / 60 AS other_documented
FROM summary
GROUP BY ALL
"""

TIME_USE_SUBTOTALS = f"""
WITH {SUMMARY}
SELECT coalesce(s.working, 'all') AS working, coalesce(s.sex, 'all') AS sex,
       coalesce(s.age, 'all') AS age, {MEAN_HOURS}, median(work / 60) AS median_work
FROM (SELECT DISTINCT * FROM summary) s
GROUP BY CUBE (s.working, s.sex, s.age)
HAVING count(*) > 0
"""

TIME_USE_WEIGHTED_TREND = f"""
WITH {SUMMARY},
yearly AS (
    SELECT survey_year, working, sex, age, sum(w) AS people,
           sum(w * needs) / sum(w) FILTER (needs IS NOT NULL) / 60 AS primary_needs,
           sum(w * work) / sum(w) FILTER (work IS NOT NULL) / 60 AS work_activities,
           sum(w * other) / sum(w) FILTER (other IS NOT NULL) / 60 AS other_activities
    FROM (SELECT DISTINCT *, case_weight AS w FROM summary)
    WHERE isfinite(w) AND w > 0
    GROUP BY ALL
)
SELECT this.*, this.work_activities - previous.work_activities AS work_change
FROM yearly this LEFT JOIN yearly previous
  ON (previous.survey_year + 1, previous.working, previous.sex, previous.age)
   = (this.survey_year, this.working, this.sex, this.age)
"""

TIME_USE_YEARLY_REFRESH = f"""
WITH {SUMMARY}
SELECT years.survey_year, working, sex, age, {MEAN_HOURS}
FROM (SELECT DISTINCT survey_year FROM summary) years
JOIN summary ON summary.survey_year <= years.survey_year
GROUP BY ALL
"""

DIARY_VALIDATION = f"""
WITH days AS (
    SELECT case_id, telfs, tesex, teage, [*COLUMNS('{_MINUTE_COLUMN_PATTERN}')] AS day,
           count(*) OVER (PARTITION BY case_id) AS copies
    FROM diaries
)
SELECT DISTINCT * FROM (
    SELECT case_id, unnest([
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN telfs IS NULL OR telfs NOT BETWEEN 1 AND 5 THEN 'bad_status' END,
        CASE WHEN tesex IS NULL OR tesex NOT IN (1, 2) THEN 'bad_sex' END,
        CASE WHEN teage IS NULL OR teage < 15 THEN 'bad_age' END,
        CASE WHEN list_count(day) < len(day) THEN 'missing_minutes'
             WHEN list_sum(day) <> 1440 THEN 'not_full_day' END,
        CASE WHEN list_min(day) < 0 THEN 'negative_minutes' END
    ]) AS problem
    FROM days
)
WHERE problem IS NOT NULL
"""

DIARY_LONG_FORMAT = f"""
WITH {_ENTRIES}
SELECT DISTINCT case_id, activity, minutes,
       CASE WHEN regexp_matches(activity, '{_NEEDS_PATTERN}') THEN 'primary_needs'
            WHEN regexp_matches(activity, '{_WORK_PATTERN}') THEN 'work_activities'
            WHEN regexp_matches(activity, '{_OTHER_PATTERN}') THEN 'other_activities'
            ELSE 'none' END AS activity_group
FROM entries
WHERE minutes IS DISTINCT FROM 0
"""

ACTIVITY_COLUMN_GROUPS = f"""
WITH {_ENTRIES},
rules(rule_set, activity_group, pattern) AS (VALUES
    ('documented', 'primary_needs', '{_NEEDS_PATTERN}'),
    ('documented', 'work_activities', '{_WORK_PATTERN}'),
    ('documented', 'other_activities', '{_OTHER_PATTERN}'),
    ('as_coded', 'primary_needs', '{_NEEDS_PATTERN}'),
    ('as_coded', 'work_activities', '{_CODED_WORK_PATTERN}'),
    ('as_coded', 'other_activities', '{_CODED_OTHER_PATTERN}')
),
totals AS (
    SELECT unnest(['documented', 'as_coded']) AS rule_set, activity AS column_name,
           coalesce(sum(minutes), 0)::BIGINT AS total_minutes
    FROM entries
    GROUP BY activity
)
SELECT totals.rule_set, column_name, coalesce(activity_group, 'none') AS activity_group,
       total_minutes
FROM totals
LEFT JOIN rules ON rules.rule_set = totals.rule_set AND regexp_matches(column_name, pattern)
"""

ACTIVITY_HIERARCHY_TOTALS = f"""
WITH {_ENTRIES},
per_case AS (
    SELECT case_id, code_prefix, sum(greatest(minutes, 0)) AS minutes
    FROM (
        SELECT case_id, minutes, unnest([activity[:3], activity[:5], activity]) AS code_prefix
        FROM (SELECT DISTINCT * FROM entries)
    )
    GROUP BY ALL
)
SELECT code_prefix, sum(minutes)::BIGINT AS total_minutes,
       count(*) FILTER (minutes > 0) AS participants, participants / count(*) AS participation,
       total_minutes / nullif(participants, 0) AS minutes_per_participant
FROM per_case
GROUP BY code_prefix
"""

TOP_ACTIVITIES_PER_GROUP = f"""
WITH {_ENTRIES},
totals AS (
    SELECT {_LABELS}, activity, sum(greatest(minutes, 0))::BIGINT AS total_minutes,
           count(*) AS diaries
    FROM (SELECT DISTINCT * FROM entries) WHERE telfs <= 4
    GROUP BY ALL
)
SELECT working, sex, age,
       row_number() OVER (
           PARTITION BY working, sex, age ORDER BY total_minutes DESC, activity
       )::INT AS place,
       activity, total_minutes, total_minutes / diaries AS mean_minutes
FROM totals WHERE total_minutes > 0
QUALIFY place <= 10
"""

ACTIVITY_CORRELATIONS = f"""
WITH {_ENTRIES},
cases AS (SELECT DISTINCT * FROM entries),
full_days AS (
    SELECT case_id FROM cases GROUP BY case_id
    HAVING count(minutes) = count(*) AND sum(minutes) = 1440
),
days AS (
    SELECT case_id, activity[:3] AS category, sum(minutes) AS minutes
    FROM cases SEMI JOIN full_days USING (case_id)
    GROUP BY ALL
),
categories AS (SELECT DISTINCT activity[:3] AS category FROM entries)
SELECT ca.category AS category_a, cb.category AS category_b, count(a.case_id) AS diaries,
       nullif(corr(a.minutes, b.minutes), 'NaN'::DOUBLE) AS correlation
FROM categories ca
JOIN categories cb ON ca.category < cb.category
LEFT JOIN days a ON a.category = ca.category
LEFT JOIN days b ON b.category = cb.category AND b.case_id = a.case_id
GROUP BY ALL
"""
