"""Engagement: counts, channel ranking, distribution summaries, per-video and per-author stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipscope.functions.dates import calendar_date, hours_between, utc_instant
from clipscope.functions.sql_fragments import ANNOTATED_COMMENTS_CTE, date_sql, instant_sql

ENGAGEMENT_METRICS = ("view_count", "like_count", "comment_count")


def corpus_counts(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """One row: video_rows, comment_rows, counted in a single aggregate over both tables."""
    tagged = videos.select(F.lit(1).alias("v"), F.lit(0).alias("c")).unionByName(
        comments.select(F.lit(0).alias("v"), F.lit(1).alias("c"))
    )
    return tagged.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("video_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("comment_rows"),
    )


def channel_influence(videos: DataFrame) -> DataFrame:
    """(channel_title, total_views, video_count), most viewed first, NULL title last on ties."""
    return (
        videos.groupBy("channel_title")
        .agg(
            F.sum("view_count").cast("long").alias("total_views"),
            F.count("video_id").alias("video_count"),
        )
        .orderBy(F.desc_nulls_last("total_views"), F.asc_nulls_last("channel_title"))
    )


def top_channels(influence: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed channel titles with their rank."""
    top = influence.orderBy(F.desc_nulls_last("total_views"), F.asc_nulls_last("channel_title")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("total_views"), F.asc_nulls_last("channel_title"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "channel_title", "total_views", "video_count"
    )


def _long_metrics(videos: DataFrame, metrics) -> DataFrame:
    return videos.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics
        ])).alias("mv")
    ).select("mv.metric", "mv.value")


def _log_bucket(v):
    # A monotone coarse bucket of a value, so that ordering by (bucket, value)
    # is ordering by value while each bucket's values can be ranked apart.
    mag = F.floor(F.log2(F.abs(v).cast("double") + 1.0) * 16).cast("long")
    return F.when(v < 0, -mag - 1).otherwise(mag)


def exact_lower_quantiles(long_df: DataFrame, key: str, value: str, probs) -> DataFrame:
    """Exact lower quantiles of ``value`` per ``key``: the smallest v with at least q of values <= v.

    Values are first counted per distinct value (a partial aggregate), then
    ranked inside coarse value buckets that are ranked apart, so no single task
    ever holds all values of a key.  Returns (key, q0, q1, ...) for ``probs``.
    """
    counts = (
        long_df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("bucket", _log_bucket(F.col(value)))
    )
    buckets = counts.groupBy(key, "bucket").agg(F.sum("c").alias("bc"))
    wb = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("bc").over(wb), F.lit(0))).withColumn(
        "n", F.sum("bc").over(Window.partitionBy(key))
    )
    wv = Window.partitionBy(key, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(buckets.select(key, "bucket", "before", "n"), [key, "bucket"]).withColumn(
        "cum", F.col("before") + F.sum("c").over(wv)
    )
    aggs = []
    for i, q in enumerate(probs):
        # cum/n >= q, compared exactly in integers: cum >= ceil(q * n)
        need = F.ceil(F.lit(q) * F.col("n"))
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col(value))).alias(f"q{i}"))
    return ranked.groupBy(key).agg(*aggs)


def engagement_summary(videos: DataFrame, metrics=ENGAGEMENT_METRICS) -> DataFrame:
    """Per metric: count, mean, sample stddev, min, exact lower quartiles and max, all typed."""
    long_df = _long_metrics(videos, metrics)
    stats = long_df.groupBy("metric").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_lower_quantiles(long_df, "metric", "value", [0.25, 0.5, 0.75])
    names = videos.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    out = names.join(stats, "metric", "left").join(qs, "metric", "left")
    return out.select(
        "metric",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
        "max",
    )


def approx_engagement_quartiles(videos: DataFrame, accuracy: int = 10_000, metrics=ENGAGEMENT_METRICS) -> DataFrame:
    """Per metric, approximate quartiles with rank error about 1/accuracy of the row count."""
    long_df = _long_metrics(videos, metrics)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long_df.groupBy("metric").agg(q.alias("q")).select(
        "metric", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def video_comment_summary(scored: DataFrame) -> DataFrame:
    """Per video: rows, distinct comments and authors, total likes, mean sentiment."""
    return scored.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.count_distinct("comment_id").alias("distinct_comments"),
        F.count_distinct("author").alias("distinct_authors"),
        F.sum("like_count").cast("long").alias("total_likes"),
        F.avg("sentiment_score").alias("mean_sentiment"),
    )


def top_commenters(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with most distinct comments (a comment fetched twice counts once)."""
    per_author = (
        comments.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count_distinct("video_id", "comment_id").alias("comment_count"),
            F.count_distinct("video_id").alias("video_count"),
        )
    )
    top = per_author.orderBy(F.desc("comment_count"), F.asc("author")).limit(k)
    w = Window.orderBy(F.desc("comment_count"), F.asc("author"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "author", "comment_count", "video_count")


def top_liked_comments_per_video(comments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most liked distinct comments of every video.

    Exact repeated rows share a dense rank (the ordering covers every column),
    so duplicates are removed after the per-video limit instead of with a
    full-table distinct; Spark applies the limit before the shuffle.
    """
    w = Window.partitionBy("video_id").orderBy(
        F.desc_nulls_last("like_count"), F.asc_nulls_first("comment_id"), F.asc_nulls_first("author"),
        F.asc_nulls_first("text"), F.asc_nulls_first("published_at"),
    )
    ranked = comments.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "video_id", F.col("rank").cast("int").alias("rank"), "comment_id", "author", "text",
        "like_count", "published_at",
    ).distinct()


def video_tag_frequency(videos: DataFrame) -> DataFrame:
    """(year, tag, video_count): distinct videos per normalized tag and publish year."""
    d = calendar_date(F.col("published_at"))
    tags = videos.select("video_id", F.year(d).alias("year"), F.explode("tags").alias("tag"))
    norm = F.regexp_replace(F.lower(F.col("tag")), r"^\s+|\s+$", "")
    return (
        tags.where(F.col("year").isNotNull())
        .select("video_id", "year", norm.alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
        .groupBy("year", "tag")
        .agg(F.count_distinct("video_id").alias("video_count"))
    )


def comment_response_lag(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per video: comment rows and hours from publication to the first saved comment."""
    pub = videos.groupBy("video_id").agg(F.min(utc_instant(F.col("published_at"))).alias("pub"))
    first = comments.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.min(utc_instant(F.col("published_at"))).alias("first"),
    )
    return (
        first.join(pub, "video_id")
        .where(F.col("pub").isNotNull() & F.col("first").isNotNull())
        .select("video_id", "comment_rows", hours_between(F.col("first"), F.col("pub")).alias("first_comment_hours"))
    )


# ---- reference SQL (DuckDB) over the corpus tables --------------------------


CORPUS_COUNTS_SQL = """
SELECT (SELECT count(*) FROM videos) AS video_rows, (SELECT count(*) FROM video_comments) AS comment_rows
"""

CHANNEL_INFLUENCE_SQL = """
SELECT channel_title, CAST(sum(view_count) AS BIGINT) AS total_views, count(video_id) AS video_count
FROM videos GROUP BY 1 ORDER BY total_views DESC, channel_title NULLS LAST
"""

TOP_CHANNELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, channel_title NULLS LAST) AS INTEGER) AS rank,
       channel_title, total_views, video_count
FROM ({CHANNEL_INFLUENCE_SQL}) ORDER BY rank LIMIT 10
"""

ENGAGEMENT_SUMMARY_SQL = """
WITH m AS (
  SELECT 'view_count' AS metric, view_count AS v FROM videos
  UNION ALL SELECT 'like_count', like_count FROM videos
  UNION ALL SELECT 'comment_count', comment_count FROM videos
),
names AS (SELECT * FROM (VALUES ('view_count'), ('like_count'), ('comment_count')) t(metric))
SELECT names.metric, count(m.v) AS count, avg(m.v) AS mean,
       CASE WHEN count(m.v) >= 2 THEN stddev_samp(m.v) END AS stddev, min(m.v) AS min,
       CAST(quantile_disc(m.v, 0.25) AS BIGINT) AS q1, CAST(quantile_disc(m.v, 0.5) AS BIGINT) AS median,
       CAST(quantile_disc(m.v, 0.75) AS BIGINT) AS q3, max(m.v) AS max
FROM names LEFT JOIN m USING (metric) GROUP BY names.metric
"""

VIDEO_COMMENT_SUMMARY_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}
SELECT video_id, count(*) AS comment_rows, count(DISTINCT comment_id) AS distinct_comments,
       count(DISTINCT author) AS distinct_authors, CAST(sum(like_count) AS BIGINT) AS total_likes,
       avg(sentiment_score) AS mean_sentiment
FROM annotated GROUP BY video_id
"""

TOP_COMMENTERS_SQL = """
WITH a AS (
  SELECT author, count(DISTINCT (video_id, comment_id)) AS comment_count, count(DISTINCT video_id) AS video_count
  FROM video_comments WHERE author IS NOT NULL GROUP BY author
)
SELECT CAST(row_number() OVER (ORDER BY comment_count DESC, author) AS INTEGER) AS rank, author, comment_count, video_count
FROM a ORDER BY rank LIMIT 20
"""

TOP_LIKED_COMMENTS_PER_VIDEO_SQL = """
WITH d AS (SELECT DISTINCT * FROM video_comments),
r AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC, comment_id NULLS FIRST,
                               author NULLS FIRST, text NULLS FIRST, published_at NULLS FIRST) AS rank
  FROM d
)
SELECT video_id, CAST(rank AS INTEGER) AS rank, comment_id, author, text, like_count, published_at
FROM r WHERE rank <= 3
"""

VIDEO_TAG_FREQUENCY_SQL = f"""
WITH t AS (
  SELECT video_id, CAST(year({date_sql('published_at')}) AS INTEGER) AS year, unnest(tags) AS tag FROM videos
),
n AS (
  SELECT video_id, year, regexp_replace(lower(tag), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS tag
  FROM t WHERE year IS NOT NULL
)
SELECT year, tag, count(DISTINCT video_id) AS video_count FROM n WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1, 2
"""

COMMENT_RESPONSE_LAG_SQL = f"""
WITH pub AS (SELECT video_id, min({instant_sql('published_at')}) AS pub FROM videos GROUP BY 1),
first AS (SELECT video_id, count(*) AS comment_rows, min({instant_sql('published_at')}) AS first FROM video_comments GROUP BY 1)
SELECT first.video_id, first.comment_rows,
       (epoch_us(first.first) - epoch_us(pub.pub)) / 3600000000.0 AS first_comment_hours
FROM first JOIN pub USING (video_id) WHERE pub.pub IS NOT NULL AND first.first IS NOT NULL
"""
