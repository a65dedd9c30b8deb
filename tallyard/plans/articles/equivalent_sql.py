"""DuckDB reference SQL for the article queries, run on views named after the input tables."""

# Parse the well-formed dump lines and count the articles per language.
DUMP_COUNTS = """
marked AS (SELECT line, instr(line, '</title><text>') AS mark FROM article_lines),
dump AS (
    SELECT substr(line, mark + 14, length(line) - mark - 29) AS text
    FROM marked WHERE mark > 14 AND length(line) - mark >= 29
),
dump_counts AS (
    SELECT lang, lang_index,
           (SELECT count(*) FROM dump WHERE list_contains(string_split(text, ' '), lang))
               AS articles
    FROM languages
)"""

# One row per language and article row that mentions it.
MENTIONS = """
mentions AS (
    SELECT lang, lang_index, article_id, title
    FROM articles JOIN languages ON list_contains(string_split(text, ' '), lang)
)"""

# Term frequencies: one row per distinct article and token.
_TERMS = """
terms AS (
    SELECT article_id, title, token, count(*) AS occurrences
    FROM (
        SELECT article_id, title, unnest(string_split(text, ' ')) AS token
        FROM (SELECT DISTINCT * FROM articles)
    )
    WHERE token <> ''
    GROUP BY ALL
)"""

_ARTICLE_COUNT = "(SELECT count(DISTINCT article_id) FROM articles)"

LANGUAGE_RANKING_JOB = f"""
WITH {DUMP_COUNTS}
SELECT lang, articles, nullif(articles, 0) AS indexed_articles,
       row_number() OVER (ORDER BY articles DESC, lang_index)::INT AS place
FROM dump_counts
"""

MENTIONED_LANGUAGE_RANKING = f"""
WITH {MENTIONS}
SELECT lang, count(*) AS articles,
       row_number() OVER (ORDER BY count(*) DESC, lang_index)::INT AS place
FROM mentions
GROUP BY lang, lang_index
"""

ARTICLES_MENTIONING_LANGUAGE = """
SELECT article_id, title, text, count(*) OVER () AS matches
FROM articles
WHERE list_contains(string_split(text, ' '), 'C++')
"""

LANGUAGE_INDEX = f"""
WITH {MENTIONS}
SELECT lang, article_id, title, count(*) OVER (PARTITION BY lang) AS lang_articles FROM mentions
"""

LANGUAGE_INDEX_REFRESH = f"""
WITH {MENTIONS},
latest AS (
    SELECT * FROM article_edits
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
    SELECT article_id, title, text FROM latest WHERE NOT is_deleted
    UNION
    SELECT article_id, title, text FROM articles ANTI JOIN latest USING (article_id)
),
earlier AS (SELECT DISTINCT lang, article_id, title FROM mentions),
later AS (
    SELECT lang, article_id, title
    FROM edited JOIN languages ON list_contains(string_split(text, ' '), lang)
)
SELECT lang, article_id, coalesce(later.title, earlier.title) AS title,
       CASE WHEN earlier.title IS NULL THEN 'added'
            WHEN later.title IS NULL THEN 'removed'
            ELSE 'kept' END AS status
FROM earlier FULL JOIN later USING (lang, article_id)
"""

KEYWORD_LIST_RANKING = """
WITH counts AS (
    SELECT keyword, count(*) AS articles
    FROM (SELECT unnest(list_distinct(string_split(text, ' '))) AS keyword FROM articles)
    WHERE keyword <> ''
    GROUP BY keyword
),
listed AS (SELECT list_id, keyword, min(list_pos) AS list_pos FROM keyword_lists GROUP BY ALL)
SELECT list_id, keyword, coalesce(counts.articles, 0) AS articles,
       row_number() OVER (
           PARTITION BY list_id ORDER BY counts.articles DESC NULLS LAST, list_pos
       )::INT AS place
FROM listed LEFT JOIN counts USING (keyword)
"""

KEYWORD_LIST_SEARCH = f"""
WITH {_TERMS},
listed AS (
    SELECT list_id, keyword, count(*) OVER (PARTITION BY list_id) AS keywords
    FROM (SELECT DISTINCT list_id, keyword FROM keyword_lists)
)
SELECT list_id, article_id, title, sum(occurrences)::BIGINT AS hits
FROM listed JOIN terms ON token = keyword
GROUP BY list_id, article_id, title, keywords
HAVING count(*) = keywords
"""

TOKEN_INDEX_BLOCKS = f"""
WITH {_TERMS},
numbered AS (
    SELECT token, article_id,
           ((row_number() OVER (PARTITION BY token ORDER BY article_id) - 1) // 1000)::INT
               AS block_no,
           count(*) OVER (PARTITION BY token) AS token_articles
    FROM terms
)
SELECT token, block_no, list(article_id ORDER BY article_id) AS article_ids, token_articles
FROM numbered
GROUP BY token, block_no, token_articles
"""

LANGUAGE_CO_MENTIONS = f"""
WITH {MENTIONS},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY lang) AS articles FROM (SELECT DISTINCT * FROM mentions)
)
SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS shared_articles,
       a.articles AS articles_a, b.articles AS articles_b,
       count(*) / (a.articles + b.articles - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.article_id = b.article_id AND a.lang_index < b.lang_index
GROUP BY a.lang, b.lang, a.articles, b.articles
"""

LANGUAGE_TOP_ARTICLES = f"""
WITH {_TERMS},
sized AS (SELECT *, sum(occurrences) OVER (PARTITION BY article_id)::BIGINT AS tokens FROM terms)
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, article_id)::INT AS place,
       article_id, title, occurrences AS mentions, tokens
FROM sized JOIN languages ON lang = token
QUALIFY place <= 10
"""

LANGUAGE_RANKING_LOOSE_MATCH = """
WITH alphabet AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals),
texts AS (
    SELECT text, translate(text, capitals, lower(capitals)) AS folded FROM articles, alphabet
),
patterns AS (
    SELECT lang, lang_index,
           '(^|[^a-z0-9+#])' || regexp_escape(translate(lang, capitals, lower(capitals)))
               || '($|[^a-z0-9+#])' AS pattern
    FROM languages, alphabet
),
counts AS (
    SELECT lang, lang_index,
           count(*) FILTER (list_contains(string_split(text, ' '), lang)) AS strict_articles,
           count(*) FILTER (regexp_matches(folded, pattern)) AS loose_articles
    FROM patterns LEFT JOIN texts ON true
    GROUP BY ALL
)
SELECT lang, strict_articles, loose_articles,
       row_number() OVER (ORDER BY strict_articles DESC, lang_index)::INT AS strict_place,
       row_number() OVER (ORDER BY loose_articles DESC, lang_index)::INT AS loose_place
FROM counts
"""

LANGUAGE_ASSOCIATED_TOKENS = f"""
WITH {_TERMS},
sized AS (SELECT article_id, token, count(*) OVER (PARTITION BY token) AS articles FROM terms),
shared AS (
    SELECT lang, named.articles AS lang_articles, other.token, other.articles AS token_articles,
           count(*) AS shared_articles
    FROM languages
    JOIN sized named ON named.token = lang
    JOIN sized other ON other.article_id = named.article_id AND other.token <> lang
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT lang,
       row_number() OVER (
           PARTITION BY lang
           ORDER BY shared_articles / token_articles DESC, shared_articles DESC, token
       )::INT AS place,
       token, shared_articles, token_articles,
       shared_articles / token_articles / (lang_articles / {_ARTICLE_COUNT}) AS lift
FROM shared
QUALIFY place <= 20
"""

FREQUENT_TOKENS = f"""
WITH {_TERMS}
SELECT token, count(*) AS articles, row_number() OVER (ORDER BY count(*) DESC, token)::INT AS place
FROM terms
GROUP BY token
HAVING 100 * count(*) >= {_ARTICLE_COUNT}
"""

LANGUAGE_RANKING_HISTORY = """
WITH days AS (
    SELECT unnest(generate_series(min(edited_at)::DATE - 1, max(edited_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS as_of
    FROM article_edits
), versions AS (
    SELECT article_id, edited_at, edit_id,
           list_intersect(string_split(text, ' '), (SELECT list(lang) FROM languages)) AS langs
    FROM (
        SELECT article_id, edited_at, edit_id, if(is_deleted, NULL, text) AS text FROM article_edits
        UNION ALL SELECT article_id, TIMESTAMP '-infinity', 0, text FROM articles
    )
), states AS (
    SELECT as_of, article_id, langs FROM days JOIN versions ON edited_at::DATE <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, article_id ORDER BY edited_at DESC, edit_id DESC) = 1
), mentions AS (
    SELECT as_of, article_id, unnest(langs) AS lang, true AS now FROM states
), compared AS (
    SELECT * FROM mentions
    FULL JOIN (SELECT as_of + 1 AS as_of, article_id, lang, true AS earlier FROM mentions)
    USING (as_of, article_id, lang)
)
SELECT as_of, lang, count(now) AS articles,
       count(now) FILTER (earlier IS NULL) AS gained, count(earlier) FILTER (now IS NULL) AS lost,
       row_number() OVER (PARTITION BY as_of ORDER BY count(now) DESC, lang_index)::INTEGER AS place
FROM days CROSS JOIN languages LEFT JOIN compared USING (as_of, lang)
WHERE as_of > (SELECT min(as_of) FROM days)
GROUP BY as_of, lang, lang_index
"""
