"""Streaming jobs: landed pages and saved comments read as streams.

Each job reads its tables with a file stream source (declared schema, a
bounded number of bytes per micro-batch) and writes through a restart-safe
sink (``streaming.sinks``).  Counts and sessions are kept in Spark's state store; the ingest
of comments and videos needs none, since it appends each batch's records to a log.
Results do not depend on arrival order or batch sizes: of several records of a key
the newest landing by (landed_at, page_id, position) counts, and no watermark drops late rows.

Each job takes explicit ``sink_dir`` and ``checkpoint_dir``; calling it again
with the same folders resumes from the saved progress.  The checkpoint lies
in the sink folder unless another is named; without a sink folder a fresh run
folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipscope import paths
from clipscope.functions.dates import utc_instant
from clipscope.functions.sql_fragments import ANNOTATED_COMMENTS_CTE, instant_sql, json_object_sql, page_items_sql
from clipscope.operators.annotate import with_stance
from clipscope.operators.trends import MONTHLY_STANCE_COUNTS_SQL, with_comment_month
from clipscope.operators.upsert import latest_item_per_key
from clipscope.schemas import COMMENT_SCHEMA, PAGE_SCHEMA, VIDEO_COLUMNS, VIDEO_SCHEMA
from clipscope.sources import pages as pg
from clipscope.sources.pages import accepted_detail_item_sql, comment_item_columns_sql, detail_item_columns_sql
from clipscope.sources.tables import load_stance_lexicon, table_glob
from clipscope.streaming.sinks import append_to_log, compact, latest_by_group, latest_by_key, newest_records, run_to_end

BYTES_PER_TRIGGER = 10 << 30


def read_stream(spark: SparkSession, base_dir: str, name: str, schema, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(table_glob(base_dir, name))
    )


def _dirs(spark, name, sink_dir, checkpoint_dir):
    sink_dir = sink_dir or f"{paths.run_dir(spark, name)}/table"
    checkpoint_dir = checkpoint_dir or f"{sink_dir.rstrip('/')}/_checkpoint"  # progress belongs to what was written
    return sink_dir.rstrip("/"), checkpoint_dir.rstrip("/")


_LANDING = [T.StructField("landed_at", T.TimestampType()), T.StructField("page_id", T.LongType()),
            T.StructField("position", T.IntegerType())]
INGESTED_COMMENT_SCHEMA = T.StructType([*COMMENT_SCHEMA.fields, *_LANDING])
UPSERTED_VIDEO_SCHEMA = T.StructType([*VIDEO_SCHEMA.fields, *_LANDING])
COMMENT_KEY = ["video_id", "comment_id"]


def _newest_per_key(items: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f not in _LANDING and f.name not in keys]
    return latest_item_per_key(items, keys, values)


def ingest_threads(spark: SparkSession, base_dir: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Stream thread pages into the log of comments and the page quarantine; each page is parsed once."""
    def tables(parsed: DataFrame) -> dict[str, DataFrame]:
        return {
            "quarantine": parsed.where(F.col("reason").isNotNull()).select(
                F.lit("thread").alias("source"), "page_id", "run_id", "request_key", "page_no", "status", "reason", "landed_at"),
            "comments": _newest_per_key(pg.comment_items_from(parsed.where("parsed")), COMMENT_KEY, INGESTED_COMMENT_SCHEMA),
        }

    append_to_log(pg.parse_pages(read_stream(spark, base_dir, "thread_pages", PAGE_SCHEMA), "thread"),
                  tables, sink_dir, f"{checkpoint_dir}/pages")
    compact(spark, f"{sink_dir}/comments", INGESTED_COMMENT_SCHEMA, COMMENT_KEY, current=newest_records)


def ingested_comments(spark: SparkSession, sink_dir: str) -> DataFrame:
    return newest_records(spark, f"{sink_dir.rstrip('/')}/comments", INGESTED_COMMENT_SCHEMA, COMMENT_KEY)


def stream_thread_ingest(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Comments keyed by (video_id, comment_id), each from its newest landing."""
    sink_dir, checkpoint_dir = _dirs(spark, "stream_thread_ingest", sink_dir, checkpoint_dir)
    ingest_threads(spark, base_dir, sink_dir, checkpoint_dir)
    return ingested_comments(spark, sink_dir).select(
        "video_id", "comment_id", "author", "text", "like_count", "published_at", "page_id", "landed_at"
    )


def stream_hourly_comment_volume(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                                 checkpoint_dir: str | None = None) -> DataFrame:
    """Per video and UTC hour of comment time, the number of distinct ingested comments."""
    sink_dir, checkpoint_dir = _dirs(spark, "stream_hourly_comment_volume", sink_dir, checkpoint_dir)
    ingest_threads(spark, base_dir, sink_dir, checkpoint_dir)
    comments = ingested_comments(spark, sink_dir).withColumn("ts", utc_instant(F.col("published_at")))
    return (
        comments.where(F.col("ts").isNotNull())
        .groupBy("video_id", F.window("ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("comment_count"))
        .select("video_id", F.col("w.start").alias("window_start"), "comment_count")
    )


def stream_detail_upsert(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Video records keyed by video_id, each from its newest landed detail item."""
    sink_dir, checkpoint_dir = _dirs(spark, "stream_detail_upsert", sink_dir, checkpoint_dir)
    def tables(parsed: DataFrame) -> dict[str, DataFrame]:
        items = pg.detail_items_from(parsed.where("parsed")).where(F.col("item_reason").isNull())
        return {"videos": _newest_per_key(items, ["video_id"], UPSERTED_VIDEO_SCHEMA)}

    append_to_log(pg.parse_pages(read_stream(spark, base_dir, "detail_pages", PAGE_SCHEMA), "detail"),
                  tables, sink_dir, f"{checkpoint_dir}/pages")
    compact(spark, f"{sink_dir}/videos", UPSERTED_VIDEO_SCHEMA, ["video_id"], current=newest_records)
    return newest_records(spark, f"{sink_dir}/videos", UPSERTED_VIDEO_SCHEMA, ["video_id"]).select(*VIDEO_COLUMNS, "landed_at")


def _labelled_comment_stream(spark, base_dir):
    lex = load_stance_lexicon(spark, base_dir)
    c = read_stream(spark, base_dir, "video_comments", COMMENT_SCHEMA)
    return with_stance(c, lex)


def stream_monthly_stance_counts(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                                 checkpoint_dir: str | None = None) -> DataFrame:
    """Comments per (year, month, stance) of the comment's own date, kept current as comments arrive."""
    sink_dir, checkpoint_dir = _dirs(spark, "stream_monthly_stance_counts", sink_dir, checkpoint_dir)
    counts = (
        with_comment_month(_labelled_comment_stream(spark, base_dir))
        .groupBy("year", "month", "stance")
        .agg(F.count(F.lit(1)).alias("comment_count"))
    )
    run_to_end(counts, "update", sink_dir, checkpoint_dir)
    schema = T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("stance", T.StringType()), T.StructField("comment_count", T.LongType()),
    ])
    return latest_by_key(spark, sink_dir, schema, ["year", "month", "stance"])


def stream_sliding_stance_counts(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                                 checkpoint_dir: str | None = None, days: int = 7) -> DataFrame:
    """Stance counts in ``days``-day windows starting at every UTC midnight."""
    sink_dir, checkpoint_dir = _dirs(spark, "stream_sliding_stance_counts", sink_dir, checkpoint_dir)
    c = _labelled_comment_stream(spark, base_dir).withColumn("ts", utc_instant(F.col("published_at")))
    counts = (
        c.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", f"{days} days", "1 day").alias("w"), "stance")
        .agg(F.count(F.lit(1)).alias("comment_count"))
        .select(F.col("w.start").alias("window_start"), "stance", "comment_count")
    )
    run_to_end(counts, "update", sink_dir, checkpoint_dir)
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("stance", T.StringType()),
        T.StructField("comment_count", T.LongType()),
    ])
    return latest_by_key(spark, sink_dir, schema, ["window_start", "stance"])


SESSION_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("comment_rows", T.LongType()),
    T.StructField("video_count", T.LongType()),
])

_SESSION_STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("lasts", T.ArrayType(T.LongType())),
    T.StructField("rows", T.ArrayType(T.LongType())), T.StructField("videos", T.ArrayType(T.ArrayType(T.StringType()))),
])


def stream_author_sessions(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                           checkpoint_dir: str | None = None, gap_minutes: int = 30) -> DataFrame:
    """Each author's activity sessions: comments less than ``gap_minutes`` apart share a session.

    A stateful operator keeps, per author, a summary of each session (first
    and last instant, rows, videos).  New comments of a micro-batch, late ones
    included, are merged into those sessions, which may join two sessions
    into one; the author's updated sessions then replace the earlier ones in
    the sink.  Only authors seen in a batch are touched.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    sink_dir, checkpoint_dir = _dirs(spark, "stream_author_sessions", sink_dir, checkpoint_dir)
    gap = gap_minutes * 60_000_000
    c = read_stream(spark, base_dir, "video_comments", COMMENT_SCHEMA).withColumn(
        "ts", F.unix_micros(utc_instant(F.col("published_at")))
    )
    events = c.where(F.col("ts").isNotNull() & F.col("author").isNotNull()).select("author", "ts", "video_id")

    # Defined here so that it is shipped to Python workers with the job.
    def merge_sessions(key, batches, state):
        import pandas as pd

        def sweep(items):
            # items sorted by start: join neighbours closer than the gap.
            merged = []
            for s, l, r, v in items:
                if merged and s - merged[-1][1] < gap:
                    ms, ml, mr, mv = merged[-1]
                    merged[-1] = (ms, max(ml, l), mr + r, mv | v)
                else:
                    merged.append((s, l, r, set(v)))
            return merged

        (author,) = key
        sessions = []
        if state.exists:
            starts, lasts, rows, videos = state.get
            sessions = [(s, l, r, set(v)) for s, l, r, v in zip(starts, lasts, rows, videos)]
        for pdf in batches:
            # Each Arrow chunk is folded in as it arrives, so memory follows the
            # number of sessions, not the number of comments of a busy author.
            chunk = pdf.sort_values("ts")
            items = [(ts, ts, 1, {vid} if vid is not None else set())
                     for ts, vid in zip(chunk["ts"].tolist(), chunk["video_id"].tolist())]
            sessions = sweep(sorted(sessions + sweep(items), key=lambda x: (x[0], x[1])))
        state.update((
            [m[0] for m in sessions], [m[1] for m in sessions], [m[2] for m in sessions],
            [sorted(m[3]) for m in sessions],
        ))
        yield pd.DataFrame({
            "author": [author] * len(sessions),
            "session_start": pd.to_datetime([m[0] for m in sessions], unit="us", utc=True),
            "session_end": pd.to_datetime([m[1] + gap for m in sessions], unit="us", utc=True),
            "comment_rows": [m[2] for m in sessions],
            "video_count": [len(m[3]) for m in sessions],
        })

    sessions = events.groupBy("author").applyInPandasWithState(
        merge_sessions, SESSION_SCHEMA, _SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )
    run_to_end(sessions, "update", sink_dir, checkpoint_dir)
    return latest_by_group(spark, sink_dir, SESSION_SCHEMA, ["author"])


def stream_landing_health(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Pages per (source, UTC hour of landing, status), and how many 200 pages were unparsable."""
    sink_dir, checkpoint_dir = _dirs(spark, "stream_landing_health", sink_dir, checkpoint_dir)
    streams = None
    for source, table in (("search", "search_pages"), ("detail", "detail_pages"), ("thread", "thread_pages")):
        s = read_stream(spark, base_dir, table, PAGE_SCHEMA).select(
            F.lit(source).alias("source"), "landed_at", "status",
            ((F.col("status") == 200) & ~pg.is_json_object(F.col("body"))).alias("bad"),
        )
        streams = s if streams is None else streams.unionByName(s)
    counts = (
        streams.groupBy("source", F.window("landed_at", "1 hour").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("bad")).alias("unparsable"))
        .select("source", F.col("w.start").alias("hour_start"), "status", "pages", "unparsable")
    )
    run_to_end(counts, "update", sink_dir, checkpoint_dir)
    schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("hour_start", T.TimestampType()),
        T.StructField("status", T.IntegerType()), T.StructField("pages", T.LongType()),
        T.StructField("unparsable", T.LongType()),
    ])
    return latest_by_key(spark, sink_dir, schema, ["source", "hour_start", "status"])


# ---- reference SQL (DuckDB): the final result once every row has streamed in --

_NEWEST_THREAD_ITEMS_SQL = f"""
WITH it AS ({page_items_sql('thread_pages')}),
items AS (SELECT landed_at, page_id, position, {comment_item_columns_sql()} FROM it)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, comment_id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
  FROM items) WHERE rn = 1
"""

STREAM_THREAD_INGEST_SQL = f"""
SELECT video_id, comment_id, author, text, like_count, published_at, page_id, landed_at
FROM ({_NEWEST_THREAD_ITEMS_SQL})
"""

STREAM_HOURLY_COMMENT_VOLUME_SQL = f"""
SELECT video_id, date_trunc('hour', ts) AS window_start, count(*) AS comment_count
FROM (SELECT video_id, {instant_sql('published_at')} AS ts FROM ({_NEWEST_THREAD_ITEMS_SQL}))
WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_DETAIL_UPSERT_SQL = f"""
WITH it AS ({page_items_sql('detail_pages')}),
items AS (SELECT landed_at, page_id, position, {detail_item_columns_sql()} FROM it WHERE {accepted_detail_item_sql()})
SELECT video_id, title, description, published_at, channel_id, channel_title, tags, view_count, like_count,
       comment_count, duration, definition, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
  FROM items) WHERE rn = 1
"""

STREAM_MONTHLY_STANCE_COUNTS_SQL = MONTHLY_STANCE_COUNTS_SQL

STREAM_SLIDING_STANCE_COUNTS_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
t AS (SELECT {instant_sql('published_at')} AS ts, stance FROM annotated),
win7 AS (SELECT date_trunc('day', ts) - to_days(k) AS window_start, stance FROM t, range(7) r(k) WHERE ts IS NOT NULL)
SELECT window_start, stance, count(*) AS comment_count FROM win7 GROUP BY 1, 2
"""

STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH t AS (
  SELECT author, video_id, {instant_sql('published_at')} AS ts FROM video_comments
),
o AS (
  SELECT *, lag(ts) OVER (PARTITION BY author ORDER BY ts) AS prev FROM t WHERE author IS NOT NULL AND ts IS NOT NULL
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY author ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT author, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS comment_rows,
       count(DISTINCT video_id) AS video_count
FROM s GROUP BY author, sid
"""

STREAM_LANDING_HEALTH_SQL = f"""
WITH p AS (
  SELECT 'search' AS source, landed_at, status, body FROM search_pages
  UNION ALL SELECT 'detail', landed_at, status, body FROM detail_pages
  UNION ALL SELECT 'thread', landed_at, status, body FROM thread_pages
)
SELECT source, date_trunc('hour', landed_at) AS hour_start, status, count(*) AS pages,
       count(*) FILTER (WHERE status = 200 AND NOT {json_object_sql('body')}) AS unparsable
FROM p GROUP BY 1, 2, 3
"""
