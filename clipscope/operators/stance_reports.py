"""Stance counts: overall, per phrase, per channel and per video year.

Comment-to-video questions pre-aggregate the (large, skewed) comment table
to one row per (video, stance) before joining the video side, so a video
holding a large share of all comments never becomes one hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.functions import text as tx
from clipscope.functions.dates import calendar_date
from clipscope.functions.stance import matched_phrases, stance_label
from clipscope.sources.tables import StanceLexicon
from clipscope.functions.sql_fragments import ANNOTATED_COMMENTS_CTE, date_sql


def stance_distribution(labelled: DataFrame) -> DataFrame:
    """(stance, comment_count) for every label that occurs."""
    return labelled.groupBy("stance").agg(F.count(F.lit(1)).alias("comment_count"))


def dominant_stance(distribution: DataFrame) -> DataFrame:
    """The most common label and its count; ties go to the label that sorts first."""
    return distribution.orderBy(F.desc("comment_count"), F.asc_nulls_last("stance")).limit(1)


def stance_phrase_hits(comments: DataFrame, lexicon: StanceLexicon, phrases: DataFrame) -> DataFrame:
    """Per lexicon phrase: comments containing it, and how many of those it decided."""
    clean = F.col("clean")
    hits = comments.select(tx.clean_text(F.col("text")).alias("clean")).select(
        stance_label(clean, lexicon).alias("stance"),
        F.explode(matched_phrases(clean, lexicon)).alias("m"),
    ).select("stance", "m.label", "m.phrase")
    counted = hits.groupBy("label", "phrase").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.count_if(F.col("stance") == F.col("label")).alias("decisive_rows"),
    )
    lex = phrases.select("label", "phrase").distinct()
    return lex.join(counted, ["label", "phrase"], "left").select(
        "label", "phrase",
        F.coalesce("comment_rows", F.lit(0)).cast("long").alias("comment_rows"),
        F.coalesce("decisive_rows", F.lit(0)).cast("long").alias("decisive_rows"),
    )


def _per_video_stance(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("video_id", "stance").agg(F.count(F.lit(1)).alias("n"))


def channel_stance_profile(labelled: DataFrame, videos: DataFrame) -> DataFrame:
    """(channel_id, stance, comment_count); a video's channel is its smallest channel id."""
    channel = videos.groupBy("video_id").agg(F.min("channel_id").alias("channel_id"))
    per_video = _per_video_stance(labelled)
    return (
        per_video.join(channel, "video_id", "left")
        .groupBy("channel_id", "stance")
        .agg(F.sum("n").cast("long").alias("comment_count"))
    )


def stance_by_video_year(labelled: DataFrame, videos: DataFrame) -> DataFrame:
    """(video_year, stance, comment_count); a video's year is that of its earliest date."""
    year = videos.groupBy("video_id").agg(
        F.year(F.min(calendar_date(F.col("published_at")))).alias("video_year")
    )
    per_video = _per_video_stance(labelled)
    return (
        per_video.join(year, "video_id", "left")
        .groupBy("video_year", "stance")
        .agg(F.sum("n").cast("long").alias("comment_count"))
    )


# ---- reference SQL (DuckDB) over the corpus tables --------------------------


STANCE_DISTRIBUTION_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}
SELECT stance, count(*) AS comment_count FROM annotated GROUP BY 1
"""

DOMINANT_STANCE_SQL = STANCE_DISTRIBUTION_SQL + "ORDER BY comment_count DESC, stance LIMIT 1\n"

STANCE_PHRASE_HITS_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
lex AS (SELECT DISTINCT label, phrase FROM stance_phrases)
SELECT lex.label, lex.phrase,
       count(a._rid) AS comment_rows,
       count(a._rid) FILTER (WHERE a.stance = lex.label) AS decisive_rows
FROM lex LEFT JOIN annotated a ON contains(a._clean, lex.phrase)
GROUP BY lex.label, lex.phrase
"""

CHANNEL_STANCE_PROFILE_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
ch AS (SELECT video_id, min(channel_id) AS channel_id FROM videos GROUP BY 1)
SELECT ch.channel_id, a.stance, count(*) AS comment_count
FROM annotated a LEFT JOIN ch USING (video_id) GROUP BY 1, 2
"""

STANCE_BY_VIDEO_YEAR_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
vy AS (SELECT video_id, CAST(year(min({date_sql('published_at')})) AS INTEGER) AS video_year FROM videos GROUP BY 1)
SELECT vy.video_year, a.stance, count(*) AS comment_count
FROM annotated a LEFT JOIN vy USING (video_id) GROUP BY 1, 2
"""
