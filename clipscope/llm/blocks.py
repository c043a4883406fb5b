"""Comparing two sets of rows within groups of any size, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_blocks(left: DataFrame, right: DataFrame, group: str, row: str,
                   compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                   left_rows: int = 512, right_rows: int = 4096) -> DataFrame:
    """``compare`` applied to every block of ``left`` with every block of ``right`` in the same ``group``.

    A group's rows are dealt to as many blocks as its size asks for, by a hash of
    the column ``row``, so no task ever holds a whole large group and the rows it
    returns are those that ``compare`` keeps.  Groups without rows on both sides are left out.
    """
    sizes = (left.groupBy(group).agg(F.count("*").alias("_l"))
             .join(right.groupBy(group).agg(F.count("*").alias("_r")), group)
             .select(group, F.ceil(F.col("_l") / left_rows).alias("_lefts"), F.ceil(F.col("_r") / right_rows).alias("_rights")))

    def dealt(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        placed = rows.join(sizes, group).withColumn(own, F.pmod(F.xxhash64(row), F.col(own_blocks)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))
        placed = placed.withColumn(other, every).drop("_lefts", "_rights")
        return placed.select(*(F.col(c).alias(c) for c in placed.columns))  # the two sides may come from one table

    keys = [group, "_lb", "_rb"]
    return (dealt(left, "_lb", "_lefts", "_rb", "_rights").groupBy(*keys)
            .cogroup(dealt(right, "_rb", "_rights", "_lb", "_lefts").groupBy(*keys)).applyInArrow(compare, schema))
