"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table.
The shards take turns, each claiming the first slot of its order that is still
free, until the table is full.  A key's hash picks a slot and the slot names the
shard.  All shards get equally many slots but for one, and when a shard joins or
leaves, few of the other shards' slots change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well above the number of shards: with 100 times as many slots as shards, loads differ by 1 %.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) of every slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and distinct")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime that is no smaller than the number of shards")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            at = place[i]
            while table[at] >= 0:
                at = (at + step[i]) % slots
            table[at] = i
            place[i] = (at + step[i]) % slots
            free -= 1
            if not free:
                return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows ``slot``, ``shard``: ``slots`` rows, whatever the data."""
    filled = ",".join(map(str, fill_table(shards, slots)))
    names = F.split(F.lit("\x1f".join(shards)), "\x1f")
    row = F.posexplode(F.split(F.lit(filled), ",")).alias("slot", "number")
    return spark.range(1).select(row).select("slot", F.element_at(names, F.col("number").cast("int") + 1).alias("shard"))


def slot_of(*keys: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a key; null keys all have the same one."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def place_rows(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with ``slot`` and ``shard``; columns of these names are replaced.

    The table of ``slots`` rows is broadcast, so rows are placed where they are,
    each with one lookup.
    """
    table = lookup_table(df.sparkSession, shards, slots)
    keep = [c for c in df.columns if c.lower() not in ("slot", "shard") or c in keys]
    slotted = df.select(*(F.col(f"`{c}`") for c in keep), slot_of(*(F.col(f"`{k}`") for k in keys), slots=slots).alias("_slot"))
    joined = slotted.join(F.broadcast(table), slotted["_slot"] == table["slot"])
    return joined.select(*(slotted[f"`{c}`"] for c in keep if c.lower() not in ("slot", "shard")), table["slot"], table["shard"])


def write_shards(df: DataFrame, keys: list[str], shards: list[str], folder: str, slots: int = SLOTS) -> DataFrame:
    """Write every row to its shard's own folder ``shard=<name>`` and return the written table.

    Rows are gathered by shard first, so that a shard has few files; Spark
    splits a shard that holds much more than the others (a hot or null key) over
    several tasks.
    """
    placed = place_rows(df, keys, shards, slots)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(placed.schema).parquet(folder)
