"""Reference SQL fragments (DuckDB dialect) that restate the column functions.

They let a query's result be checked against an independent SQL statement
over the same tables, registered as views under their table names.
"""

from __future__ import annotations


def date_sql(col: str) -> str:
    """calendar_date: the day in the first ten characters, or NULL."""
    return (
        f"(CASE WHEN regexp_matches({col}, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?$') "
        f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def instant_sql(col: str) -> str:
    """utc_instant: yyyy-mm-ddThh:mm:ss[.fff][Z] as a UTC timestamp, or NULL."""
    frac = f"regexp_extract({col}, '\\.([0-9]+)', 1)"
    micros = f"(CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad(substr({frac}, 1, 6), 6, '0') AS BIGINT) END)"
    return (
        f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z?$') "
        f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds({micros}) END)"
    )


def clean_sql(col: str) -> str:
    return f"regexp_replace(lower({col}), '[^a-z \\t\\n\\x0B\\f\\r]', '', 'g')"


# Comments with a row id, cleaned text, stance and sentiment score:
# ``annotated`` has every column of video_comments plus _rid, _clean,
# stance and sentiment_score.
ANNOTATED_COMMENTS_CTE = f"""
c AS (
  SELECT *, row_number() OVER () AS _rid, {clean_sql('text')} AS _clean FROM video_comments
),
sc AS (
  SELECT c._rid, p.label, count(DISTINCT CASE WHEN contains(c._clean, p.phrase) THEN p.phrase END) AS s
  FROM c CROSS JOIN (SELECT DISTINCT label, phrase FROM stance_phrases) p
  GROUP BY c._rid, p.label
),
mx AS (SELECT _rid, max(s) AS m FROM sc GROUP BY _rid),
win AS (
  SELECT sc._rid, CASE WHEN mx.m > 0 AND count(*) = 1 THEN min(sc.label) END AS label
  FROM sc JOIN mx ON sc._rid = mx._rid AND sc.s = mx.m
  GROUP BY sc._rid, mx.m
),
w AS (SELECT _rid, coalesce(regexp_extract_all(_clean, '[a-z]+'), []) AS words FROM c),
tok AS (SELECT _rid, words, unnest(range(1, len(words) + 1)) AS i FROM w),
hits AS (
  SELECT t._rid, pw.polarity AS p, iw.factor AS f,
         (t.i > 1 AND t.words[t.i - 1] IN (SELECT word FROM negator_words)) AS n1,
         (t.i > 2 AND t.words[t.i - 2] IN (SELECT word FROM negator_words)) AS n2
  FROM tok t
  JOIN polarity_words pw ON pw.word = t.words[t.i]
  LEFT JOIN intensifier_words iw ON t.i > 1 AND iw.word = t.words[t.i - 1]
),
vals AS (
  SELECT _rid,
         (CASE WHEN f IS NULL THEN p ELSE least(1.0, greatest(-1.0, p * f)) END)
         * (CASE WHEN n1 OR (f IS NOT NULL AND n2) THEN -0.5 ELSE 1.0 END) AS v
  FROM hits
),
scores AS (SELECT _rid, avg(v) AS score FROM vals GROUP BY _rid),
annotated AS (
  SELECT c.*, coalesce(win.label, 'Neutral') AS stance, coalesce(scores.score, 0.0) AS sentiment_score
  FROM c LEFT JOIN win USING (_rid) LEFT JOIN scores USING (_rid)
)
"""

COMMENT_MONTH = f"CAST(year({date_sql('published_at')}) AS INTEGER) AS year, CAST(month({date_sql('published_at')}) AS INTEGER) AS month"


def json_object_sql(col: str) -> str:
    """The body is one complete JSON object."""
    return f"coalesce(CASE WHEN json_valid({col}) THEN json_type({col}) = 'OBJECT' END, false)"


def items_array_sql(col: str) -> str:
    """The body is a JSON object holding an ``items`` array."""
    return f"coalesce(CASE WHEN json_valid({col}) THEN json_type({col}, '$.items') = 'ARRAY' END, false)"


def page_items_sql(table: str) -> str:
    """One row per element of ``items`` of every parsed page (status 200, JSON object)."""
    return f"""
SELECT page_id, run_id, request_key, page_no, landed_at,
       CAST(generate_subscripts(json_extract(body, '$.items[*]'), 1) AS INTEGER) AS position,
       unnest(json_extract(body, '$.items[*]')) AS item
FROM {table}
WHERE status = 200 AND {json_object_sql('body')} AND {items_array_sql('body')}
"""


def counter_sql(expr: str) -> str:
    """A base-10 integer string as BIGINT, 0 otherwise."""
    return f"coalesce(CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END, 0)"


# Spark ML's default English stop-word list (StopWordsRemover, "english"),
# in its own order; stated here so reference SQL can filter tokens the same way.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)

_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Comment documents: every comment row with its id, tokens and stop-word-free tokens.
DOCUMENTS_CTE = f"""
docs AS (
  SELECT *, list_filter(words, lambda x: NOT list_contains({_STOP_LIST_SQL}, x)) AS filtered_words
  FROM (
    SELECT *, coalesce(regexp_extract_all({clean_sql('text')}, '[a-z]+'), []) AS words,
           row_number() OVER () AS _doc
    FROM video_comments
  )
),
doc_terms AS (SELECT _doc, unnest(filtered_words) AS term FROM docs),
term_stats AS (
  SELECT term, count(*) AS total_count, count(DISTINCT _doc) AS doc_count FROM doc_terms GROUP BY term
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_index, term,
         total_count, doc_count
  FROM term_stats WHERE doc_count >= 2 ORDER BY total_count DESC, term LIMIT 5000
),
counts AS (
  SELECT d.video_id, d.comment_id, v.term_index, v.term, count(*) AS count
  FROM doc_terms t JOIN docs d USING (_doc) JOIN vocab v USING (term)
  GROUP BY d._doc, d.video_id, d.comment_id, v.term_index, v.term
),
idf AS (
  SELECT term_index, term, doc_count, ln(((SELECT count(*) FROM video_comments) + 1.0) / (doc_count + 1.0)) AS idf
  FROM vocab
)
"""
