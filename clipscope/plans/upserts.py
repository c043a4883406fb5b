"""Upserting landed records into the saved videos and comments tables.

The merged table is written as a new generation (see ``sources.store``): a
failed run leaves the previous one readable, and a re-run gives the same
table.  Each run merges the input folder's saved rows, the landed pages, and the records
that earlier runs took from pages, which the merged table keeps with their landing
place.  So a record survives after its page has been retired, and the newest one still wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipscope import paths
from clipscope.operators import upsert as up
from clipscope.schemas import COMMENT_COLUMNS, VIDEO_COLUMNS
from clipscope.sources import pages as pg
from clipscope.sources import store
from clipscope.sources.tables import read_table, spread


def _upsert(saved: DataFrame, items: DataFrame, table_dir: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    spark = saved.sparkSession
    earlier = store.read_current(spark, table_dir)
    if earlier is not None and set(up.LANDING) <= set(earlier.columns):
        landed = earlier.where("landed_at is not null")
        items = items.select(landed.columns).unionByName(landed)
    path = store.replace_table(merge(saved, items), table_dir)
    return spark.read.parquet(path).select(saved.columns)


def upsert_video_records(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge landed detail items into the saved videos; returns the new current table."""
    items = pg.detail_items_from(pg.parsed_only(spread(read_table(spark, base_dir, "detail_pages")), "detail")).where(
        F.col("item_reason").isNull()
    )
    return _upsert(read_table(spark, base_dir, "videos").select(*VIDEO_COLUMNS), items,
                   table_dir or paths.dataset_dir(spark, base_dir, "videos"), up.merge_video_records)


def upsert_comment_records(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge landed thread items into the saved comments; returns the new current table."""
    items = pg.comment_items_from(pg.parsed_only(spread(read_table(spark, base_dir, "thread_pages")), "thread"))
    return _upsert(read_table(spark, base_dir, "video_comments").select(*COMMENT_COLUMNS), items,
                   table_dir or paths.dataset_dir(spark, base_dir, "video_comments"), up.merge_comment_records)
