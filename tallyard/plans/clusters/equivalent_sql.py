"""DuckDB SQL equivalents of the clustering queries that need no iteration or random sampling."""

from tallyard.plans.loads.equivalent_sql import POSTING_FILE_LOAD
from tallyard.plans.questions.equivalent_sql import THREADS

_POINTS = f"""{THREADS},
points AS (
    SELECT question_id, lang, lang_index * 50000 AS x, high_score AS y
    FROM scored JOIN languages ON tag = lang
    WHERE answers > 0
)"""

# CTEs that assign every point to its nearest center in each center set.
ASSIGNED = f"""{_POINTS},
closest AS (
    SELECT set_name, p.x, p.y, center_index,
           pow(p.x - c.x, 2) + pow(p.y - c.y, 2) AS squared_distance
    FROM (SELECT DISTINCT x, y FROM points) p, center_sets c
    QUALIFY row_number() OVER (
        PARTITION BY set_name, p.x, p.y ORDER BY squared_distance, center_index
    ) = 1
),
assigned AS (SELECT * FROM points JOIN closest USING (x, y))"""

QUESTION_VECTORS = f"WITH {_POINTS} SELECT question_id, x, y FROM points"

CLUSTERING_INPUT_CHECK = f"""
WITH parsed AS ({POSTING_FILE_LOAD}),
scored AS (
    SELECT DISTINCT id, accepted_answer, parent_id, score, tag
    FROM parsed
    WHERE posting_type = 1 AND id IN (SELECT parent_id FROM parsed WHERE posting_type = 2)
)
SELECT 'malformed_line' AS problem, file_name AS subject, count(*) AS cases
FROM parsed JOIN posting_lines USING (line_id) WHERE parsed.problem IS NOT NULL GROUP BY file_name
UNION ALL
SELECT 'no_tag', '', count(*) FROM scored WHERE tag IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unlisted_tag', tag, count(*)
FROM scored WHERE tag NOT IN (SELECT lang FROM languages) GROUP BY tag
UNION ALL
SELECT 'too_few_points', lang, count(id)
FROM languages LEFT JOIN scored ON tag = lang GROUP BY lang HAVING count(id) < 3
"""

NEAREST_CENTER_ASSIGNMENT = f"""
WITH {ASSIGNED}
SELECT question_id, x, y, center_index, squared_distance FROM assigned WHERE set_name = 'fine'
"""

KMEANS_STEP = f"""
WITH {ASSIGNED},
moved AS (
    SELECT center_index, count(question_id) AS questions,
           coalesce(sum(p.x) // count(p.x), c.x)::INT AS new_x,
           coalesce(sum(p.y) // count(p.y), c.y)::INT AS new_y,
           pow(new_x - c.x, 2) + pow(new_y - c.y, 2) AS squared_shift
    FROM center_sets c LEFT JOIN assigned p USING (set_name, center_index)
    WHERE set_name = 'coarse'
    GROUP BY center_index, c.x, c.y
)
SELECT *, sum(squared_shift) OVER () AS total_shift, sum(squared_shift) OVER () < 20 AS converged
FROM moved
"""

CLUSTER_REPORT = f"""
WITH {ASSIGNED},
members AS (
    SELECT *, count(*) OVER (PARTITION BY center_index, lang) AS same_lang
    FROM assigned WHERE set_name = 'coarse'
),
clusters AS (
    SELECT center_index, first(lang ORDER BY same_lang DESC, x) AS lang,
           (100 * max(same_lang) // count(*))::DOUBLE AS lang_percent,
           count(*) AS questions, (sum(y) // count(*))::INT AS mean_score
    FROM members
    GROUP BY center_index
)
SELECT *, row_number() OVER (ORDER BY mean_score, center_index)::INT AS place,
       printf('%7d  %-17s (%-5.1f%%)      %7d', mean_score, lang, lang_percent, questions)
           AS report_line
FROM clusters
"""

CLUSTER_SCORE_QUARTILES = f"""
WITH {ASSIGNED}
SELECT center_index, count(*) AS questions, min(y) AS min_score,
       quantile_cont(y, 0.25) AS lower_quartile, quantile_cont(y, 0.5) AS median_score,
       quantile_cont(y, 0.75) AS upper_quartile, max(y) AS max_score
FROM assigned WHERE set_name = 'start_1'
GROUP BY center_index
"""

CLUSTER_SILHOUETTE = f"""
WITH {ASSIGNED},
places AS (
    SELECT center_index, x, y, count(*) AS n FROM assigned WHERE set_name = 'start_1' GROUP BY ALL
),
toward AS (
    SELECT p.center_index, p.x, p.y, p.n, o.center_index = p.center_index AS is_own,
           sum(o.n * (pow(p.x - o.x, 2) + pow(p.y - o.y, 2))) AS total, sum(o.n) AS size
    FROM places p, places o
    GROUP BY p.center_index, p.x, p.y, p.n, o.center_index
),
measured AS (
    SELECT center_index, n, max(total / nullif(size - 1, 0)) FILTER (is_own) AS a,
           min(total / size) FILTER (NOT is_own) AS b
    FROM toward
    GROUP BY center_index, x, y, n
)
SELECT center_index, sum(n)::BIGINT AS questions,
       sum(n * coalesce((b - a) / greatest(a, b), 0)) / sum(n) AS mean_silhouette
FROM measured
GROUP BY center_index
"""

CLUSTER_MIGRATION = f"""
WITH {ASSIGNED},
placed AS (
    SELECT question_id, set_name, center_index, c.x, c.y
    FROM assigned JOIN center_sets c USING (set_name, center_index)
)
SELECT a.center_index AS old_center, b.center_index AS new_center, count(*) AS questions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.center_index) AS share_of_old,
       max(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS squared_shift
FROM placed a JOIN placed b USING (question_id)
WHERE a.set_name = 'start_1' AND b.set_name = 'start_2'
GROUP BY a.center_index, b.center_index
"""

CLUSTER_OUTLYING_QUESTIONS = f"""
WITH {ASSIGNED}
SELECT center_index,
       row_number() OVER (
           PARTITION BY center_index ORDER BY squared_distance DESC, question_id
       )::INT AS place,
       question_id, lang, y AS high_score, squared_distance
FROM assigned WHERE set_name = 'start_1'
QUALIFY place <= 5
"""
