"""DuckDB SQL queries that compute the streaming jobs' final results from the full input tables."""

from tallyard.plans.articles.equivalent_sql import DUMP_COUNTS
from tallyard.plans.clusters.equivalent_sql import ASSIGNED
from tallyard.plans.diaries.equivalent_sql import MEAN_HOURS, SUMMARY
from tallyard.plans.loads.equivalent_sql import POSTING_FILE_LOAD
from tallyard.plans.questions.equivalent_sql import THREADS

LANGUAGE_RANKING = f"""
WITH {DUMP_COUNTS}
SELECT lang, articles, row_number() OVER (ORDER BY articles DESC, lang_index)::INT AS place
FROM dump_counts WHERE articles > 0
"""

EDIT_LANGUAGE_COUNTS = """
WITH edits AS (
    SELECT *, rank() OVER (PARTITION BY article_id ORDER BY edited_at DESC, edit_id DESC) AS recency
    FROM article_edits
)
SELECT lang, count(DISTINCT article_id) FILTER (recency = 1) AS current_articles,
       count(DISTINCT article_id) - current_articles AS former_articles
FROM languages LEFT JOIN edits ON NOT is_deleted AND list_contains(string_split(text, ' '), lang)
GROUP BY lang
"""

POSTING_INGEST = f"""
SELECT id, posting_type, accepted_answer, parent_id, score, tag, line_id,
       count(*) OVER (PARTITION BY id) AS deliveries
FROM ({POSTING_FILE_LOAD})
WHERE problem IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
"""

QUESTION_HIGH_SCORES = f"""
WITH {THREADS}
SELECT question_id, tag, answers, high_score FROM scored WHERE answers > 0
"""

DAILY_QUESTION_COUNTS = f"""
WITH {THREADS}
SELECT lang, created_at::DATE AS created_on,
       count(*) FILTER (received_at <= created_at + INTERVAL 24 HOUR) AS questions,
       count(*) FILTER (received_at > created_at + INTERVAL 24 HOUR) AS late_questions
FROM questions JOIN languages ON tag = lang
GROUP BY ALL
"""

UNANSWERED_QUESTIONS = f"""
WITH {THREADS}
SELECT question_id, tag, created_at::DATE AS created_on
FROM scored
WHERE created_at + INTERVAL 24 HOUR < (SELECT max(created_at) FROM postings)
  AND (answers = 0 OR first_answer_at > created_at + INTERVAL 24 HOUR)
"""

CLUSTER_SIZES = f"""
WITH {ASSIGNED}
SELECT center_index, count(question_id) AS questions, (sum(p.y) // count(p.y))::INT AS mean_score
FROM center_sets LEFT JOIN assigned p USING (set_name, center_index)
WHERE set_name = 'start_1'
GROUP BY center_index
"""

TIME_USE_AVERAGES = f"""
WITH {SUMMARY}
SELECT working, sex, age, {MEAN_HOURS} FROM (SELECT DISTINCT * FROM summary) GROUP BY ALL
"""
