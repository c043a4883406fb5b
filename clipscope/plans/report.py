"""The analysis report and the jobs that write whole tables.

``analysis_report`` scans each input table once: comments are reduced to
(day, stance) counts and score sums and videos to (year, month, channel)
counts and view sums, every table behind the report's charts is derived
from those small aggregates, and the headline facts are computed from the
written tables.
"""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipscope import paths
from clipscope.functions.dates import calendar_date
from clipscope.functions.sql_fragments import ANNOTATED_COMMENTS_CTE, COMMENT_MONTH
from clipscope.operators import annotate as an
from clipscope.operators import engagement as eg
from clipscope.operators import trends as tr
from clipscope.plans import upserts
from clipscope.schemas import COMMENT_COLUMNS, COMMENT_SCHEMA, VIDEO_SCHEMA
from clipscope.sources import json_files as jf
from clipscope.sources import store
from clipscope.sources.tables import load_lexicons, read_table, settle, spread

REPORT_TABLES = ("monthly_video_volume", "monthly_stance_pivot", "daily_sentiment", "top_channels",
                 "stance_distribution")


def report_facts(video_count: DataFrame, distribution: DataFrame) -> DataFrame:
    """One row: video_count, comment_count, top_stance, top_stance_count.

    ``distribution`` is (stance, comment_count); the top stance is the largest
    count, ties to the label that sorts first; NULL when there are no comments.
    """
    facts = distribution.agg(
        F.coalesce(F.sum("comment_count"), F.lit(0)).cast("long").alias("comment_count"),
        F.min(F.struct((-F.col("comment_count")).alias("neg"), F.col("stance").alias("stance"))).alias("top"),
    )
    return facts.select(
        video_count.select(F.col("video_count").cast("long")).scalar().alias("video_count"),
        "comment_count",
        F.col("top.stance").alias("top_stance"),
        (-F.col("top.neg")).cast("long").alias("top_stance_count"),
    )


def analysis_tables(videos: DataFrame, comments: DataFrame, stance_lexicon, sentiment_lexicon) -> dict[str, DataFrame]:
    """The report's side tables, from one aggregate of each input at a small grain.

    Comments are reduced in one pass to (day, stance) counts and score sums,
    and videos to (year, month, channel) counts and view sums; every side
    table is derived from those small aggregates, which are the only data
    kept in memory.
    """
    labelled = an.with_stance(an.with_sentiment(comments.select("text", "published_at"), sentiment_lexicon),
                              stance_lexicon)
    day_stance = (
        labelled.select(calendar_date(F.col("published_at")).alias("date"), "stance", "sentiment_score")
        .groupBy("date", "stance")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").alias("s"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    month_channel = (
        videos.select(calendar_date(F.col("published_at")).alias("d"), "channel_title", "view_count", "video_id")
        .groupBy(F.year("d").alias("year"), F.month("d").alias("month"), "channel_title")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("view_count").alias("views"), F.count("video_id").alias("ids"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    labels = tr.stance_columns(stance_lexicon.labels)
    pivot = (
        day_stance.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(*[F.coalesce(F.sum(F.when(F.col("stance") == F.lit(c), F.col("n"))), F.lit(0)).cast("long").alias(c)
               for c in labels])
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )
    daily = (
        day_stance.groupBy("date")
        .agg((F.sum("s") / F.sum("n")).alias("sentiment_score"), F.sum("n").cast("long").alias("comment_rows"))
        .orderBy(F.col("date").asc_nulls_first())
    )
    volume = (
        month_channel.groupBy("year", "month").agg(F.sum("n").cast("long").alias("video_count"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )
    influence = month_channel.groupBy("channel_title").agg(
        F.sum("views").cast("long").alias("total_views"), F.sum("ids").cast("long").alias("video_count")
    )
    return {
        "monthly_video_volume": volume,
        "monthly_stance_pivot": pivot,
        "daily_sentiment": daily,
        "top_channels": eg.top_channels(influence, 10),
        "stance_distribution": day_stance.groupBy("stance").agg(F.sum("n").cast("long").alias("comment_count")),
        "_video_count": month_channel.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("video_count")),
        "_persisted": [day_stance, month_channel],
    }


def write_report(videos: DataFrame, comments: DataFrame, stance_lexicon, sentiment_lexicon, out_dir: str) -> DataFrame:
    """Write the report's tables below ``out_dir`` and return its headline facts."""
    spark, out_dir = videos.sparkSession, out_dir.rstrip("/")
    tables = analysis_tables(videos, comments, stance_lexicon, sentiment_lexicon)
    try:
        for name in REPORT_TABLES:
            tables[name].write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        tables["_video_count"].write.mode("errorifexists").parquet(f"{out_dir}/video_count")
    finally:
        for df in tables["_persisted"]:
            df.unpersist()
    facts = report_facts(
        spark.read.parquet(f"{out_dir}/video_count"), spark.read.parquet(f"{out_dir}/stance_distribution")
    )
    return _settled(facts)


def analysis_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report over the saved tables ``videos`` and ``video_comments``."""
    return write_report(
        read_table(spark, base_dir, "videos"),
        spread(read_table(spark, base_dir, "video_comments").select("text", "published_at")),
        *load_lexicons(spark, base_dir), out_dir or paths.run_dir(spark, "analysis_report"),
    )


def saved_json_report(spark: SparkSession, videos_path: str, comments_path: str, lexicon_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """The report straight from the collector's saved files, indented JSON arrays of videos and of comments.

    Only the columns that the report uses are parsed; ``lexicon_dir`` holds the lexicon tables.
    """
    videos = T.StructType([VIDEO_SCHEMA[c] for c in ("video_id", "published_at", "channel_title", "view_count")])
    comments = T.StructType([COMMENT_SCHEMA[c] for c in ("text", "published_at")])
    return write_report(
        jf.read_saved_array(spark, videos_path, videos), jf.read_saved_array(spark, comments_path, comments),
        *load_lexicons(spark, lexicon_dir), out_dir or paths.run_dir(spark, "saved_json_report"),
    )


def refresh_corpus_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge everything newly landed into the saved tables, then renew the report from the merged ones.

    One row: rows of the merged tables, how many of them are new, and the top stance.  A
    re-run merges the same records again and gives the same row.
    """
    videos = upserts.upsert_video_records(spark, base_dir)
    comments = upserts.upsert_comment_records(spark, base_dir)
    facts = write_report(videos, comments.select("text", "published_at"), *load_lexicons(spark, base_dir),
                         out_dir or paths.run_dir(spark, "refresh_corpus_report"))

    def new(merged: DataFrame, name: str, *key: str) -> Column:
        known = read_table(spark, base_dir, name).select(*[F.col(c).alias(f"known_{c}") for c in key])
        same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in key])
        return merged.join(known, same, "left_anti").agg(F.count("*")).scalar()

    return _settled(facts.select(
        "video_count", "comment_count", new(videos, "videos", "video_id").alias("new_videos"),
        new(comments, "video_comments", "video_id", "comment_id").alias("new_comments"), "top_stance", "top_stance_count"))


def _settled(df: DataFrame) -> DataFrame:
    """A small result held as a local table, so a later run over the same folder cannot remove its files."""
    # Facts are one row, round-trip results two, export counts one per written month (years 1 to 9999, and none).
    return settle(df, "a job summary", 12 * 9999 + 1)


def annotate_comments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every comment with its annotations as a table and return that table."""
    path = f"{(out_dir or paths.run_dir(spark, 'annotate_comments')).rstrip('/')}/annotated_comments"
    annotated = an.annotate_comments(
        spread(read_table(spark, base_dir, "video_comments")), *load_lexicons(spark, base_dir),
    )
    annotated.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def partitioned_comment_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export comments as JSON partitioned by comment year and month; returns rows per partition.

    Each run writes a new generation of the export folder (stable for an
    input folder), which replaces the earlier export for readers of the
    newest finished generation; nothing earlier is removed.  The counts are
    read back from what was written.
    """
    path = store.next_generation_path(spark, out_dir or paths.dataset_dir(spark, base_dir, "comment_export"))
    comments = read_table(spark, base_dir, "video_comments").select(*COMMENT_COLUMNS)
    d = calendar_date(F.col("published_at"))
    jf.write_partitioned_json(
        comments.withColumn("year", F.year(d)).withColumn("month", F.month(d)), path, ["year", "month"]
    )
    schema = T.StructType(COMMENT_SCHEMA.fields + [T.StructField("year", T.IntegerType()),
                                                    T.StructField("month", T.IntegerType())])
    back = jf.read_partitioned_json(spark, path, schema)
    # One row per year and month written: bounded by the calendar, not by the data.
    return _settled(back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")))


def json_corpus_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save videos and comments as JSON arrays, read them back with declared schemas, and compare.

    Each run writes a new generation of the folder, replacing the earlier
    files for readers of the newest finished generation.
    """
    out_dir = store.next_generation_path(spark, out_dir or paths.dataset_dir(spark, base_dir, "json_corpus"))
    results = []
    for name, schema in (("videos", VIDEO_SCHEMA), ("video_comments", COMMENT_SCHEMA)):
        written = read_table(spark, base_dir, name).select(*[f.name for f in schema.fields])
        n_written = jf.write_json_array(written, f"{out_dir}/{name}")
        back = jf.read_json_array(spark, f"{out_dir}/{name}", schema)
        equal = back.intersectAll(written)
        results.append(
            back.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"), F.lit(n_written).cast("long").alias("rows_written"),
                "rows_read", equal.agg(F.count(F.lit(1))).scalar().alias("rows_equal"),
            )
        )
    return _settled(results[0].unionByName(results[1]))


# ---- reference SQL (DuckDB) over the corpus tables --------------------------

ANALYSIS_REPORT_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
dist AS (SELECT stance, count(*) AS n FROM annotated GROUP BY 1)
SELECT (SELECT count(*) FROM videos) AS video_count, (SELECT count(*) FROM video_comments) AS comment_count,
       (SELECT stance FROM dist ORDER BY n DESC, stance LIMIT 1) AS top_stance,
       (SELECT n FROM dist ORDER BY n DESC, stance LIMIT 1) AS top_stance_count
"""

PARTITIONED_COMMENT_EXPORT_SQL = f"""
SELECT year, month, count(*) AS rows FROM (SELECT {COMMENT_MONTH} FROM video_comments) GROUP BY 1, 2
"""

JSON_CORPUS_ROUNDTRIP_SQL = """
SELECT 'videos' AS table_name, count(*) AS rows_written, count(*) AS rows_read, count(*) AS rows_equal FROM videos
UNION ALL
SELECT 'video_comments', count(*), count(*), count(*) FROM video_comments
"""
