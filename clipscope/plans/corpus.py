"""Building the corpus from landed collection pages.

Per collection run: the first ``hits_per_year`` search hits of each year
(by page number, then position), the detail records of the selected videos,
and up to ``comments_per_video`` comments of each selected video (by page
number, then position).  Only counted pages are used (see ``sources.pages``);
every other page is written to a quarantine table with its reason.

Each page table is scanned and parsed once, into a written table that every
output is derived from.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipscope import paths
from clipscope.operators.selection import first_per_group
from clipscope.schemas import VIDEO_COLUMNS
from clipscope.sources import pages as pg
from clipscope.sources import store
from clipscope.sources.tables import read_table, spread

SOURCES = ("search", "detail", "thread")
BUILT_TABLES = ("quarantine", "videos", "comments")
HITS_PER_YEAR = 50
COMMENTS_PER_VIDEO = 800
CORPUS_COMMENT_COLUMNS = ["run_id", "video_id", "comment_id", "author", "text", "like_count", "published_at"]


@dataclass
class CorpusParts:
    """The DataFrames of one corpus build; nothing is computed until they are used."""

    quarantine: DataFrame
    kept_hits: DataFrame
    selected: DataFrame
    videos: DataFrame
    comments: DataFrame
    detail_items: DataFrame
    thread_counted: DataFrame


def parsed_tables(spark: SparkSession, base_dir: str, out_dir: str) -> list[DataFrame]:
    """The search, detail and thread pages of ``base_dir``, parsed and marked with their reasons."""
    return [pg.write_parsed_pages(spread(read_table(spark, base_dir, f"{source}_pages")), source,
                                  f"{out_dir.rstrip('/')}/parsed/{source}") for source in SOURCES]


def counted(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("reason").isNull())


def corpus_parts(search: DataFrame, detail: DataFrame, thread: DataFrame,
                 hits_per_year: int = HITS_PER_YEAR, comments_per_video: int = COMMENTS_PER_VIDEO) -> CorpusParts:
    """The parts of a corpus build from parsed pages that are marked with their reasons."""
    quarantine = functools.reduce(DataFrame.unionByName, [
        pg.rejections(pages, source) for source, pages in zip(SOURCES, (search, detail, thread), strict=True)])

    hits = pg.search_hits_from(counted(search)).withColumn(
        "year", F.substring(F.substring_index(F.col("request_key"), "/", -1), 1, 4).try_cast("int")
    )
    wh = Window.partitionBy("run_id", "year").orderBy("page_no", "position", "page_id")
    kept_hits = hits.withColumn("_rn", F.row_number().over(wh)).where(F.col("_rn") <= hits_per_year).drop("_rn")
    selected = kept_hits.where(F.col("video_id").isNotNull()).select("run_id", "video_id").distinct()

    detail_items = pg.detail_items_from(counted(detail)).where(F.col("item_reason").isNull())
    videos = detail_items.join(selected, ["run_id", "video_id"], "left_semi").select("run_id", *VIDEO_COLUMNS)

    thread_counted = counted(thread)
    items = pg.comment_items_from(thread_counted).join(selected, ["run_id", "video_id"], "left_semi")
    order = [F.col(c) for c in ("page_no", "position", "page_id")]
    comments = first_per_group(items, ["run_id", "video_id"], order, comments_per_video, spread_by="page_id").select(
        *CORPUS_COMMENT_COLUMNS)
    return CorpusParts(quarantine, kept_hits, selected, videos, comments, detail_items, thread_counted)


def build_corpus(parts: CorpusParts, out_dir: str) -> dict[str, int]:
    """Write quarantine, videos and comments tables below ``out_dir``.

    Returns the records written per table and also writes them as the
    ``record_counts`` table (table_name, records) beside the outputs.
    """
    out_dir = out_dir.rstrip("/")
    counts = {}
    spark = parts.comments.sparkSession
    for name, df in (("quarantine", parts.quarantine), ("videos", parts.videos), ("comments", parts.comments)):
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        counts[name] = spark.read.parquet(f"{out_dir}/{name}").count()
    spark.createDataFrame(sorted(counts.items()), "table_name string, records bigint").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/record_counts")
    return counts


def collect_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the corpus from the page tables of ``base_dir``; returns the written comments table."""
    out_dir = out_dir or paths.run_dir(spark, "collect_corpus")
    build_corpus(corpus_parts(*parsed_tables(spark, base_dir, out_dir)), out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/comments")


def run_collection_summary_of(search: DataFrame, detail: DataFrame, thread: DataFrame) -> DataFrame:
    """Per run: pages landed and rejected, hits kept, selected, detailed and refused videos, comments kept."""
    parts = corpus_parts(search, detail, thread)
    landed = search.select("run_id").unionByName(detail.select("run_id")).unionByName(thread.select("run_id"))
    detailed = parts.detail_items.select("run_id", "video_id").join(parts.selected, ["run_id", "video_id"], "left_semi").distinct()
    # Thread requests of selected videos with a 403 page and no counted page.
    refused = (
        thread.where(F.col("status") == 403).select("run_id", F.col("request_key").alias("video_id")).distinct()
        .join(parts.selected, ["run_id", "video_id"], "left_semi")
        .join(parts.thread_counted.select("run_id", F.col("request_key").alias("video_id")), ["run_id", "video_id"], "left_anti")
    )

    def tagged(df, metric):
        return df.select("run_id", F.lit(metric).alias("metric"))

    metrics = ["pages_landed", "pages_rejected", "hits_kept", "selected_videos", "detailed_videos",
               "comments_kept", "comments_disabled_videos"]
    long_df = (
        tagged(landed, "pages_landed")
        .unionByName(tagged(parts.quarantine, "pages_rejected"))
        .unionByName(tagged(parts.kept_hits, "hits_kept"))
        .unionByName(tagged(parts.selected, "selected_videos"))
        .unionByName(tagged(detailed, "detailed_videos"))
        .unionByName(tagged(parts.comments, "comments_kept"))
        .unionByName(tagged(refused, "comments_disabled_videos"))
    )
    return long_df.groupBy("run_id").agg(*[F.count_if(F.col("metric") == m).alias(m) for m in metrics])


def run_collection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_collection_summary_of(*parsed_tables(spark, base_dir, paths.run_dir(spark, "run_collection_summary")))


def corpus_build_counts(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the corpus and return how many records each of its tables holds per collection run.

    Every build is a new generation of ``table_dir``, which replaces the earlier
    one for readers of the newest; the counts are read back from what was written.
    """
    out_dir = store.next_generation_path(spark, table_dir or paths.dataset_dir(spark, base_dir, "corpus"))
    pages = parsed_tables(spark, base_dir, out_dir)
    build_corpus(corpus_parts(*pages), out_dir)
    runs = functools.reduce(DataFrame.unionByName, [p.select("run_id") for p in pages]).where("run_id is not null").distinct()
    none = runs.select("run_id", F.explode(F.array(*map(F.lit, BUILT_TABLES))).alias("table_name"), F.lit(0).alias("n"))
    written = [spark.read.parquet(f"{out_dir}/{name}").select("run_id", F.lit(name).alias("table_name"), F.lit(1).alias("n"))
               for name in BUILT_TABLES]
    return functools.reduce(DataFrame.unionByName, written, none).where("run_id is not null").groupBy(
        "run_id", "table_name").agg(F.sum("n").cast("long").alias("records"))


def missing_pages(search: DataFrame, detail: DataFrame, thread: DataFrame) -> DataFrame:
    """The pages that a collection run still has to fetch, from parsed pages marked with their reasons.

    A page is missing if it landed but never usably (``failed``), or if it never
    landed though the page before it names a next one, or though it is the first page of
    a selected video (``not_landed``).  Refused threads are final, and pages beyond the
    hits per year or comments per video that a build keeps are not needed.
    Only keys, counts and page tokens take part, no items.
    """
    latest = F.struct("landed_at", "page_id")
    token, is_counted = F.coalesce("next_page_token", F.lit("")), F.col("reason").isNull()
    landed = functools.reduce(DataFrame.unionByName, [
        pages.withColumn("source", F.lit(source)) for source, pages in zip(SOURCES, (search, detail, thread), strict=True)
    ]).groupBy("source", *pg.PAGE_KEY).agg(
        F.count("*").alias("attempts"), F.max_by("status", latest).alias("last_status"),
        F.max(is_counted).alias("usable"), F.max(F.coalesce(F.col("status") == 403, F.lit(False))).alias("refused"),
        F.max(is_counted & (token != "")).alias("has_next"),
        F.coalesce(F.max(F.when(is_counted, F.size("items"))), F.lit(0)).alias("n_items"))

    selected = corpus_parts(search, detail, thread).selected
    requested = detail.select("run_id", F.explode(F.split("request_key", ",")).alias("video_id")).distinct()
    threads = thread.select("run_id", F.col("request_key").alias("video_id")).distinct()
    first = [selected.join(known, ["run_id", "video_id"], "left_anti").select(
        F.lit(source).alias("source"), "run_id", F.col("video_id").alias("request_key"), F.lit(1).alias("page_no"))
        for source, known in (("detail", requested), ("thread", threads))]
    following = landed.where("has_next").select("source", "run_id", "request_key", (F.col("page_no") + 1).alias("page_no"))
    expected = functools.reduce(DataFrame.unionByName, [following, *first]).select(
        "*", F.lit(0).cast("long").alias("attempts"), F.lit(None).cast("int").alias("last_status"), F.lit(False).alias("usable"),
        F.lit(False).alias("refused"), F.lit(False).alias("has_next"), F.lit(0).alias("n_items"))

    pages = landed.unionByName(expected).groupBy("source", *pg.PAGE_KEY).agg(
        F.sum("attempts").alias("attempts"), F.max("last_status").alias("last_status"), F.max("usable").alias("usable"),
        F.max("refused").alias("refused"), F.max("n_items").alias("n_items"))
    before = Window.partitionBy("source", "run_id", "request_key").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum("n_items").over(before), F.lit(0))
    enough = F.when(F.col("source") == "search", held >= HITS_PER_YEAR).when(
        F.col("source") == "thread", held >= COMMENTS_PER_VIDEO).otherwise(False)
    return pages.withColumn("enough", enough).where(~F.col("enough") & ~F.col("usable")).where(
        ~((F.col("source") == "thread") & F.col("refused"))).select(
        "source", *pg.PAGE_KEY, F.when(F.col("attempts") > 0, "failed").otherwise("not_landed").alias("reason"),
        "attempts", "last_status")


def refetch_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page that the collection runs of ``base_dir`` still have to fetch."""
    return missing_pages(*parsed_tables(spark, base_dir, paths.run_dir(spark, "refetch_worklist")))


def detail_item_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every unusable item of the landed detail pages with its place and reason, and return that table.

    The page keeps its other items.  An element that is no object counts as one without an id.
    """
    out_dir = (out_dir or paths.run_dir(spark, "detail_item_quarantine")).rstrip("/")
    pages = pg.parsed_only(spread(read_table(spark, base_dir, "detail_pages")), "detail")
    reason = F.when(F.col("video_id").isNull(), "missing_id").otherwise(F.col("item_reason"))
    pg.detail_items_from(pages).where(F.col("item_reason").isNotNull()).select(
        "page_id", "run_id", "page_no", "position", "video_id", reason.alias("reason")
    ).write.mode("errorifexists").parquet(f"{out_dir}/rejected_items")
    return spark.read.parquet(f"{out_dir}/rejected_items")
