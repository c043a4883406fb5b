"""Per-comment annotations: cleaned text, tokens, sentiment and stance.

All annotations depend only on the comment's text and are computed with
native expressions, so a whole annotation pass is one narrow projection with
no shuffle.  Rows are never dropped: repeated and empty comments keep their
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipscope.functions import sentiment as sent
from clipscope.functions import stance as st
from clipscope.functions import text as tx
from clipscope.functions.lookup import LiteralMap
from clipscope.sources.tables import SentimentLexicon, StanceLexicon
from clipscope.functions.sql_fragments import ANNOTATED_COMMENTS_CTE, DOCUMENTS_CTE, clean_sql


def clean_comment_text(comments: DataFrame) -> DataFrame:
    """video_id, comment_id, text and its cleaned form."""
    return comments.select(
        "video_id", "comment_id", "text", tx.clean_text(F.col("text")).alias("clean_text")
    )


def comment_tokens(comments: DataFrame) -> DataFrame:
    """video_id, comment_id, words and stop-word-free words."""
    words = tx.tokenize(tx.clean_text(F.col("text")))
    return comments.select("video_id", "comment_id", words.alias("words")).withColumn(
        "filtered_words", tx.remove_stop_words(F.col("words"))
    )


# Intermediate columns are materialized (and dropped again) so that the
# cleaned text and the token array are computed once per row, however many
# phrases or tokens read them.

def with_stance(comments: DataFrame, lexicon: StanceLexicon, text_col: str = "text") -> DataFrame:
    """Adds ``stance`` from the cleaned ``text_col``.

    The cleaned text and each label's score are materialized first, so the
    decision reads each score once.
    """
    df = comments.withColumn("_clean", tx.clean_text(F.col(text_col)))
    score_cols = {label: f"_score_{i}" for i, label in enumerate(lexicon.labels)}
    if st.is_large(lexicon):
        df = df.withColumn("_found", st.found_labels(F.col("_clean"), lexicon))
        scores = st.scores_of_found(F.col("_found"), lexicon)
    else:
        scores = {label: st.phrase_score(F.col("_clean"), lexicon.phrases[label]) for label in lexicon.labels}
    df = df.select("*", *[scores[label].alias(c) for label, c in score_cols.items()])
    df = df.withColumn(
        "stance", st.stance_from_scores(F.col("_clean"), {label: F.col(c) for label, c in score_cols.items()})
    )
    return df.drop("_clean", "_found", *score_cols.values())


def with_sentiment(comments: DataFrame, lexicon: SentimentLexicon, text_col: str = "text") -> DataFrame:
    """Adds ``sentiment_score`` from the tokens of the cleaned ``text_col``."""
    return (
        comments.withColumn("_words", tx.tokenize(tx.clean_text(F.col(text_col))))
        .withColumn("sentiment_score", sent.sentiment_score(F.col("_words"), lexicon))
        .drop("_words")
    )


def stance_label(comments: DataFrame, lexicon: StanceLexicon) -> DataFrame:
    return with_stance(comments, lexicon).select("video_id", "comment_id", "stance")


def sentiment_score(comments: DataFrame, lexicon: SentimentLexicon) -> DataFrame:
    return with_sentiment(comments, lexicon).select("video_id", "comment_id", "sentiment_score")


def annotate_comments(
    comments: DataFrame, stance_lexicon: StanceLexicon, sentiment_lexicon: SentimentLexicon
) -> DataFrame:
    """The six comment columns plus clean_text, words, filtered_words, sentiment_score, stance."""
    base = comments.select(
        "video_id", "comment_id", "author", "text", "like_count", "published_at"
    ).withColumn("clean_text", tx.clean_text(F.col("text")))
    base = base.withColumn("words", tx.tokenize(F.col("clean_text")))
    return (
        base.withColumn("filtered_words", tx.remove_stop_words(F.col("words")))
        .withColumn("sentiment_score", sent.sentiment_score(F.col("words"), sentiment_lexicon))
        .withColumn("stance", st.stance_label(F.col("clean_text"), stance_lexicon))
    )


def sentiment_lexicon_coverage(comments: DataFrame, lexicon: SentimentLexicon, polarity: DataFrame) -> DataFrame:
    """Per row of ``polarity`` (``word``, ``polarity``): the comments that use the word, and how often it is changed.

    ``hits`` are all its uses, ``intensified_hits`` those just after an intensifier, and
    ``negated_hits`` those just after a negator or after a negator and an intensifier.  Words never used have zeros.
    """
    known, factors = LiteralMap(lexicon.polarity, "double"), LiteralMap(lexicon.intensifiers, "double")

    def is_negator(token: Column) -> Column:
        return F.coalesce(token.isin(list(lexicon.negators)), F.lit(False))

    words = F.col("words")

    def use(token: Column, i: Column) -> Column:
        stronger = factors.get(F.get(words, i - 1)).isNotNull()
        negated = is_negator(F.get(words, i - 1)) | (stronger & is_negator(F.get(words, i - 2)))
        return F.when(known.get(token).isNotNull(), F.struct(token.alias("word"), stronger.alias("stronger"), negated.alias("negated")))

    hits = comments.select(tx.tokenize(tx.clean_text(F.col("text"))).alias("words")).select(
        F.filter(F.transform(words, use), lambda h: h.isNotNull()).alias("hits"))
    # a comment counts where it uses the word first
    uses = hits.select(F.explode(F.transform("hits", lambda h, i: F.struct(
        h.alias("hit"), (F.array_position(F.col("hits.word"), h["word"]) == i + 1).alias("first")))).alias("u"))
    counted = uses.select("u.hit.*", "u.first").groupBy("word").agg(
        F.count_if("first").alias("comment_rows"), F.count("*").alias("hits"),
        F.count_if("stronger").alias("intensified_hits"), F.count_if("negated").alias("negated_hits"))
    return polarity.select("word", "polarity").join(counted, "word", "left").na.fill(
        0, ["comment_rows", "hits", "intensified_hits", "negated_hits"])


# ---- reference SQL (DuckDB) over the corpus tables --------------------------


CLEAN_COMMENT_TEXT_SQL = f"""
SELECT video_id, comment_id, text, {clean_sql('text')} AS clean_text FROM video_comments
"""

STANCE_LABEL_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}
SELECT video_id, comment_id, stance FROM annotated
"""

SENTIMENT_SCORE_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}
SELECT video_id, comment_id, sentiment_score FROM annotated
"""

COMMENT_TOKENS_SQL = f"WITH {DOCUMENTS_CTE} SELECT video_id, comment_id, words, filtered_words FROM docs\n"

ANNOTATE_COMMENTS_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}, {DOCUMENTS_CTE.replace('FROM video_comments', 'FROM annotated', 1)}
SELECT video_id, comment_id, author, text, like_count, published_at, _clean AS clean_text, words, filtered_words,
       sentiment_score, stance
FROM docs
"""

SENTIMENT_LEXICON_COVERAGE_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
used AS (
  SELECT _rid, words[i] AS word, i > 1 AND words[i - 1] IN (SELECT word FROM intensifier_words) AS stronger,
         i > 1 AND words[i - 1] IN (SELECT word FROM negator_words) AS before,
         i > 2 AND words[i - 2] IN (SELECT word FROM negator_words) AS earlier
  FROM tok
)
SELECT p.word, p.polarity, count(DISTINCT _rid) AS comment_rows, count(_rid) AS hits,
       count(*) FILTER (WHERE stronger) AS intensified_hits,
       count(*) FILTER (WHERE before OR (stronger AND earlier)) AS negated_hits
FROM polarity_words p LEFT JOIN used u ON u.word = p.word GROUP BY 1, 2
"""
