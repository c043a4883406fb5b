"""Merging newly landed records into saved tables, one current row per key.

Each key's winner is chosen with one ``min(struct(...))`` aggregate whose
leading fields encode the priority.  The aggregate has a map-side partial
step, so a key that holds a large share of all candidates is reduced inside
each task before the shuffle.  Merging is idempotent: merging the output again
with the same pages gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.schemas import COMMENT_COLUMNS, VIDEO_COLUMNS

#: Where a landed record came from, kept with it in merged tables.
LANDING = {"landed_at": "timestamp", "page_id": "bigint", "position": "int"}


def _page_priority() -> list:
    # Newest landing first, then larger page id, then later position.
    return [
        (-F.unix_micros(F.col("landed_at"))).alias("p1"),
        (-F.col("page_id")).alias("p2"),
        (-F.col("position")).alias("p3"),
    ]


def latest_item_per_key(items: DataFrame, key_cols, value_cols) -> DataFrame:
    """Per key, the item from the newest page (then page id, then position): value columns and landing place."""
    columns = [*value_cols, *LANDING]
    best = F.min(F.struct(*_page_priority(), *columns))
    return items.groupBy(*key_cols).agg(best.alias("b")).select(*key_cols, *[F.col(f"b.{c}").alias(c) for c in columns])


def _merge(saved: DataFrame, items: DataFrame, keys: list[str], columns: list[str], counters: list[str]) -> DataFrame:
    """Per key the newest landed item, else the saved row with the largest counters; with its landing place.

    Rows that tie are decided by their own values in table order, NULLs first, so no column is carried twice.
    """
    landing, values = list(LANDING), [c for c in columns if c not in keys]
    none = [F.lit(None).cast(t).alias(c) for c, t in LANDING.items()]
    priority = F.struct(
        F.col("landed_at").isNull().alias("is_saved"), *_page_priority(),
        *[F.when(F.col("landed_at").isNull(), -F.col(c)).alias(f"most_{c}") for c in counters], *values, *landing)
    rows = saved.select(*columns, *none).unionByName(items.select(*columns, *landing))
    best = rows.groupBy(*keys).agg(F.min(priority).alias("b"))
    return best.select(*[F.col(c) if c in keys else F.col(f"b.{c}").alias(c) for c in columns],
                       *[F.col(f"b.{c}").alias(c) for c in landing])


def merge_video_records(saved: DataFrame, page_items: DataFrame) -> DataFrame:
    """One record per video id: the newest landed item if any, else the best saved row.

    The best saved row has the largest view, like and comment counts, then is
    the smallest in its remaining columns in table order (NULLs first).  ``landed_at``, ``page_id`` and ``position``
    say where a landed record came from and are NULL for a saved one.
    """
    return _merge(saved, page_items, ["video_id"], VIDEO_COLUMNS, ["view_count", "like_count", "comment_count"])


def merge_comment_records(saved: DataFrame, page_items: DataFrame) -> DataFrame:
    """One row per (video_id, comment_id): the newest landed item, else the most liked saved row; as for videos."""
    return _merge(saved, page_items, ["video_id", "comment_id"], COMMENT_COLUMNS, ["like_count"])


def view_count_growth(saved: DataFrame, page_items: DataFrame) -> DataFrame:
    """Per video with a landed view count and a saved row: saved max views, latest views, growth."""
    landed = latest_item_per_key(
        page_items.where(F.col("has_view_count")), ["video_id"], ["view_count"]
    ).select("video_id", F.col("view_count").alias("latest_views"))
    saved_max = saved.groupBy("video_id").agg(F.max("view_count").alias("saved_views"))
    return saved_max.join(landed, "video_id").select(
        "video_id", "saved_views", "latest_views", (F.col("latest_views") - F.col("saved_views")).alias("growth")
    )
