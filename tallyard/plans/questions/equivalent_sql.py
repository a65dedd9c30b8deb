"""DuckDB SQL equivalents of the Q&A queries, over views named after the input tables."""

from tallyard.plans.articles.equivalent_sql import MENTIONS

# CTEs for deduplicated questions and answers, and each question's answer count and high score.
THREADS = """
questions AS (SELECT DISTINCT * FROM postings WHERE posting_type = 1),
answers AS (SELECT DISTINCT * FROM postings WHERE posting_type = 2),
scored AS (
    SELECT q.id AS question_id, q.accepted_answer, q.parent_id, q.score, q.tag, q.created_at,
           count(a.id) AS answers,
           min(a.created_at) AS first_answer_at,
           bool_or(a.id = q.accepted_answer) AS has_accepted,
           CASE WHEN count(a.id) > 0 THEN greatest(max(a.score), 0) END AS high_score
    FROM questions q LEFT JOIN answers a ON a.parent_id = q.id
    GROUP BY ALL
)"""

# CTEs for the postings with all changes applied.
_MERGED_POSTINGS = """
winners AS (
    SELECT * FROM posting_changes
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed AS (
    SELECT posting_id AS id, posting_type, accepted_answer, parent_id, score, tag,
           change_id AS last_change_id
    FROM winners WHERE NOT is_deleted
    UNION
    SELECT id, posting_type, accepted_answer, parent_id, score, tag, NULL
    FROM postings WHERE id NOT IN (SELECT posting_id FROM winners)
)"""

QUESTION_ANSWER_PAIRS = """
SELECT q.id AS question_id, q.accepted_answer, q.score AS question_score, q.tag,
       a.id AS answer_id, a.score AS answer_score
FROM postings q JOIN postings a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2
"""

QUESTION_THREADS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY answer_id) - 1 AS entry_no,
           count(*) OVER (PARTITION BY question_id) AS thread_size
    FROM ({QUESTION_ANSWER_PAIRS})
)
SELECT question_id, (entry_no // 1000)::INT AS block_no, tag,
       list(struct_pack(id := answer_id, score := answer_score) ORDER BY answer_id) AS answers,
       thread_size
FROM numbered
GROUP BY ALL
"""

THREAD_ANSWERS = (
    f"SELECT question_id, tag, answer_id, answer_score FROM ({QUESTION_ANSWER_PAIRS})"
)

QUESTION_HIGH_SCORES = f"""
WITH {THREADS}
SELECT question_id, accepted_answer, parent_id, score, tag, high_score FROM scored WHERE answers > 0
"""

THREAD_HIGH_SCORES = (
    f"SELECT question_id, tag, high_score FROM ({QUESTION_HIGH_SCORES})"
)

TOP_ANSWERS_PER_QUESTION = f"""
WITH {THREADS}
SELECT q.id AS question_id,
       row_number() OVER (PARTITION BY q.id ORDER BY a.score DESC, a.id)::INT AS place,
       a.id AS answer_id, a.score,
       max(a.score::BIGINT) OVER (PARTITION BY q.id) - a.score AS behind_best,
       count(*) OVER (PARTITION BY q.id) AS answers
FROM questions q JOIN answers a ON a.parent_id = q.id
QUALIFY place <= 3
"""

ACCEPTED_VERSUS_BEST_ANSWER = f"""
WITH {THREADS},
compared AS (
    SELECT q.id AS question_id, q.accepted_answer, a.id, a.score,
           max(a.score) FILTER (a.id = q.accepted_answer) OVER (PARTITION BY q.id) AS accepted_score
    FROM questions q JOIN answers a ON a.parent_id = q.id
)
SELECT question_id, accepted_answer, accepted_score,
       first(id ORDER BY score DESC, id) AS best_answer, max(score) AS best_score,
       count(*) AS better_answers
FROM compared
WHERE score > accepted_score
GROUP BY ALL
"""

POSTING_LINK_AUDIT = """
SELECT DISTINCT * FROM (
    SELECT a.id,
           CASE WHEN a.parent_id IS NULL THEN 'no_parent'
                WHEN p.id IS NULL THEN 'parent_unknown'
                WHEN p.posting_type <> 1 THEN 'parent_not_question'
                WHEN p.created_at > a.created_at THEN 'before_question' END AS problem,
           a.parent_id AS linked_id
    FROM postings a LEFT JOIN postings p ON p.id = a.parent_id
    WHERE a.posting_type = 2
    UNION ALL
    SELECT q.id,
           CASE WHEN p.id IS NULL THEN 'accepted_unknown'
                WHEN p.posting_type <> 2 OR p.parent_id IS DISTINCT FROM q.id
                    THEN 'accepted_elsewhere' END,
           q.accepted_answer
    FROM postings q LEFT JOIN postings p ON p.id = q.accepted_answer
    WHERE q.posting_type = 1 AND q.accepted_answer IS NOT NULL
)
WHERE problem IS NOT NULL
"""

LANGUAGE_ANSWER_STATS = f"""
WITH {THREADS}
SELECT lang, count(question_id) AS questions, count(*) FILTER (scored.answers = 0) AS unanswered,
       coalesce(sum(scored.answers), 0)::BIGINT AS answers,
       count(*) FILTER (has_accepted) AS accepted,
       median(greatest(epoch_us(first_answer_at) - epoch_us(created_at), 0) / 1e6)
           FILTER (scored.answers > 0) AS median_wait_seconds
FROM languages LEFT JOIN scored ON tag = lang
GROUP BY lang
"""

HIGH_SCORE_STANDING = f"""
WITH {THREADS}
SELECT question_id, lang, high_score,
       rank() OVER (PARTITION BY lang ORDER BY high_score DESC) AS place,
       (rank() OVER (PARTITION BY lang ORDER BY high_score) - 1)
           / count(*) OVER (PARTITION BY lang) AS share_below
FROM scored JOIN languages ON tag = lang
WHERE answers > 0
"""

LANGUAGE_MONTHLY_TREND = f"""
WITH {THREADS},
monthly AS (
    SELECT lang, date_trunc('month', created_at)::DATE AS month_start, question_id, high_score
    FROM scored JOIN languages ON tag = lang
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM monthly
),
filled AS (
    SELECT lang, month_start, count(question_id) AS questions, avg(high_score) AS mean_high_score
    FROM (SELECT lang, month_start FROM languages, months)
    LEFT JOIN monthly USING (lang, month_start)
    GROUP BY ALL
)
SELECT lang, month_start, questions,
       questions / nullif(sum(questions) OVER (PARTITION BY month_start), 0) AS question_share,
       sum(questions) OVER (PARTITION BY lang ORDER BY month_start ROWS 11 PRECEDING)::BIGINT
           AS questions_12m,
       mean_high_score
FROM filled
"""

ANSWER_SCORE_PERCENTILES = f"""
WITH {THREADS},
numbered AS (
    SELECT lang, a.score, row_number() OVER (PARTITION BY lang ORDER BY a.score) AS place,
           count(*) OVER (PARTITION BY lang) AS answers
    FROM languages JOIN questions q ON q.tag = lang JOIN answers a ON a.parent_id = q.id
)
SELECT lang, percentile, min(score) AS score, answers
FROM numbered
JOIN (SELECT unnest([25, 50, 75, 90, 99]) AS percentile) ON 100 * place >= percentile * answers
GROUP BY ALL
"""

LANGUAGE_POPULARITY_COMPARISON = f"""
WITH {THREADS}, {MENTIONS},
figures AS (
    SELECT lang, lang_index,
           (SELECT count(DISTINCT article_id) FROM mentions m WHERE m.lang = l.lang) AS articles,
           (SELECT count(*) FROM scored WHERE tag = l.lang) AS questions,
           (SELECT avg(high_score) FROM scored WHERE tag = l.lang) AS mean_high_score
    FROM languages l
)
SELECT lang, articles, questions, mean_high_score,
       row_number() OVER (ORDER BY articles DESC, lang_index)::INT AS article_place,
       row_number() OVER (ORDER BY questions DESC, lang_index)::INT AS question_place
FROM figures
"""

POSTING_CHANGES_MERGE = f"WITH {_MERGED_POSTINGS} SELECT * FROM changed"

HIGH_SCORE_REFRESH = f"""
WITH {THREADS}, {_MERGED_POSTINGS},
rescored AS (
    SELECT q.id AS question_id, greatest(max(a.score), 0) AS new_high_score
    FROM changed q JOIN changed a ON a.parent_id = q.id
    WHERE q.posting_type = 1 AND a.posting_type = 2
    GROUP BY q.id
)
SELECT question_id, high_score AS old_high_score, new_high_score
FROM (SELECT * FROM scored WHERE answers > 0) FULL JOIN rescored USING (question_id)
"""
