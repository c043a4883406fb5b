"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.llm.files import settled


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every id in the links ``a``, ``b``.

    In each round an id takes the smallest label among its neighbours, then its
    label's own label, so long chains shorten to half.  Every round is a written
    table: nothing is collected, and lost executors cost one round at most.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
    labels = settled(labels, f"{folder}/round-0")
    number = 0
    while True:
        number += 1
        theirs = labels.select(F.col("id").alias("b"), F.col("component").alias("theirs"))
        best = both.join(theirs, "b").groupBy(F.col("a").alias("id")).agg(F.min("theirs").alias("best"))
        nearer = labels.join(best, "id").select("id", F.col("component").alias("old"), F.least("component", "best").alias("step"))
        jump = labels.select(F.col("id").alias("step"), F.col("component").alias("next"))
        moved = nearer.join(jump, "step").select("id", "old", F.least("step", "next").alias("component"))
        moved = settled(moved, f"{folder}/round-{number}")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
