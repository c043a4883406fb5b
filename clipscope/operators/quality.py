"""Data-quality reports: missing, empty and unreadable values; repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipscope.functions.dates import calendar_date, utc_instant
from clipscope.functions.sql_fragments import date_sql
from clipscope.schemas import COMMENT_SCHEMA, VIDEO_SCHEMA

_DATE_COLUMNS = ("published_at",)


def _column_checks(df: DataFrame, table_name: str) -> DataFrame:
    """One aggregate pass computing null, empty and unreadable counts for every column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            empty = F.count_if(c == "")
        elif isinstance(f.dataType, T.ArrayType):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("long")
        aggs.append(empty.alias(f"e__{f.name}"))
        if f.name in _DATE_COLUMNS:
            bad = F.count_if(c.isNotNull() & (c != "") & calendar_date(c).isNull())
        else:
            bad = F.lit(0).cast("long")
        aggs.append(bad.alias(f"u__{f.name}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n__{f.name}").cast("long").alias("null_rows"),
            F.col(f"e__{f.name}").cast("long").alias("empty_rows"),
            F.col(f"u__{f.name}").cast("long").alias("unreadable_rows"),
        )
        for f in df.schema.fields
    ])
    return wide.select(F.col("rows"), F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", F.col("rows").cast("long").alias("rows"),
        "r.null_rows", "r.empty_rows", "r.unreadable_rows",
    )


def corpus_quality_report(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per column of videos and comments with null, empty and unreadable counts."""
    return _column_checks(videos, "videos").unionByName(_column_checks(comments, "video_comments"))


def _duplicates(df: DataFrame, table_name: str, id_cols) -> DataFrame:
    """rows, distinct rows, distinct ids and ids that have two or more distinct rows.

    One grouping by every column gives each distinct row with its multiplicity;
    a second grouping by id and a final global aggregate give all four counts
    without a join.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy(*id_cols).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_ids"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows", "distinct_ids", "conflicting_ids")


def duplicate_record_report(videos: DataFrame, comments: DataFrame) -> DataFrame:
    return _duplicates(videos, "videos", ["video_id"]).unionByName(
        _duplicates(comments, "video_comments", ["video_id", "comment_id"])
    )


def copied_comments(comments: DataFrame) -> DataFrame:
    """Per text that two or more comments carry: its comments, authors, videos, first and last posting time.

    Letter case and white space do not tell texts apart.  A comment is a distinct
    (video_id, comment_id); null and blank texts are left out.
    """
    same = F.trim(F.regexp_replace(F.lower("text"), r"\p{IsWhite_Space}+", " "))
    posted = utc_instant(F.col("published_at"))
    return (
        comments.select(same.alias("text"), "video_id", "comment_id", "author", posted.alias("posted"))
        .where(F.col("text") != "")
        .groupBy("text")
        .agg(
            F.count_distinct("video_id", "comment_id").alias("comment_count"),
            F.count_distinct("author").alias("author_count"),
            F.count_distinct("video_id").alias("video_count"),
            F.min("posted").alias("first_posted_at"),
            F.max("posted").alias("last_posted_at"),
        )
        .where(F.col("comment_count") > 1)
    )


# ---- reference SQL (DuckDB) over the corpus tables --------------------------

DUPLICATE_RECORD_REPORT_SQL = """
SELECT 'videos' AS table_name, (SELECT count(*) FROM videos) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM videos)) AS distinct_rows,
       (SELECT count(DISTINCT video_id) FROM videos) AS distinct_ids,
       (SELECT count(*) FROM (SELECT video_id FROM (SELECT DISTINCT * FROM videos) GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'video_comments', (SELECT count(*) FROM video_comments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM video_comments)),
       (SELECT count(*) FROM (SELECT DISTINCT video_id, comment_id FROM video_comments)),
       (SELECT count(*) FROM (SELECT video_id, comment_id FROM (SELECT DISTINCT * FROM video_comments) GROUP BY 1, 2 HAVING count(*) >= 2))
"""


def _quality_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            empty = f"count(*) FILTER (WHERE {c} = '')"
        elif isinstance(f.dataType, T.ArrayType):
            empty = f"count(*) FILTER (WHERE len({c}) = 0)"
        else:
            empty = "0"
        bad = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND {date_sql(c)} IS NULL)"
               if c in _DATE_COLUMNS else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, CAST({empty} AS BIGINT) AS empty_rows, "
            f"CAST({bad} AS BIGINT) AS unreadable_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


CORPUS_QUALITY_REPORT_SQL = (
    _quality_sql("videos", VIDEO_SCHEMA) + "\nUNION ALL\n" + _quality_sql("video_comments", COMMENT_SCHEMA) + "\n"
)
