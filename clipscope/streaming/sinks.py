"""Restart-safe sinks for streaming aggregates.

``foreachBatch`` writes each micro-batch's output into its own folder
``epoch=<batch id>/attempt=<name>``.  A batch replayed after a failure runs again,
so that its state is saved, and writes another attempt; readers use one finished
attempt of each batch, so every batch counts once and nothing is ever removed.
Together with the query's checkpoint this makes a stop and restart equal to one
uninterrupted run.

* ``update`` mode outputs only keys whose aggregate changed; the current
  table is, per key, the row of the newest epoch (``latest_by_key``).
  ``compact`` writes the current table as a snapshot once many epochs have
  accumulated; readers then read the newest snapshot and only the epochs
  after it.
* A log (``append_to_log``) takes the records of each batch as they are, with
  their landing place.  Readers and snapshots choose the newest record per key (``newest_records``), so the
  stream keeps no state and batches may arrive in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipscope.operators.upsert import LANDING, latest_item_per_key


def epoch_writer(path: str):
    path = path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{path}/epoch={epoch_id}/attempt=a{uuid.uuid4().hex}")

    return write


def run_to_end(stream: DataFrame, mode: str, sink_path: str, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through ``stream`` into ``sink_path``, then stop."""
    w = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(epoch_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()


def append_to_log(stream: DataFrame, tables: Callable[[DataFrame], dict[str, DataFrame]], sink_dir: str, checkpoint: str) -> None:
    """Process everything available now; each micro-batch is computed once and appended to every one of its ``tables``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in tables(batch).items():
                epoch_writer(f"{sink_dir}/{name}")(rows, epoch_id)
        finally:
            batch.unpersist()

    stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


SNAPSHOTS = "_snapshots"


def _epochs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Finished epochs in order, each with the folder that holds its rows."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return {}
    out = {}
    for st in fs.listStatus(path(folder)):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("epoch="):
            attempts = sorted(a.getPath().getName() for a in fs.listStatus(st.getPath())
                              if a.isDirectory() and fs.exists(path(a.getPath(), "_SUCCESS")))
            if attempts:
                out[int(name[len("epoch="):])] = f"{folder.rstrip('/')}/{name}/{attempts[0]}"
    return dict(sorted(out.items()))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    from pyspark.sql import types as T

    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
    path = path.rstrip("/")
    parts = []
    snaps = _epochs(spark, f"{path}/{SNAPSHOTS}")
    newest = max(snaps, default=-1)
    for base, folders in ((f"{path}/{SNAPSHOTS}", [snaps[newest]] if snaps else []),
                          (path, [f for e, f in _epochs(spark, path).items() if e > newest])):
        if folders:
            parts.append(spark.read.schema(full).option("basePath", base).parquet(*folders))
    out = parts[0] if parts else spark.createDataFrame([], full)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("attempt")


def compact(spark: SparkSession, path: str, schema, keys, min_epochs: int = 20, current: Callable | None = None) -> bool:
    """Snapshot the current table when ``min_epochs`` epochs have landed since the last snapshot.

    The snapshot is written under the epoch it covers; a failed snapshot has
    no success marker and is ignored.  ``current`` reads the table, by default
    ``latest_by_key``.  Returns whether a snapshot was written.
    """
    path = path.rstrip("/")
    last = max(_epochs(spark, f"{path}/{SNAPSHOTS}"), default=-1)
    pending = [e for e in _epochs(spark, path) if e > last]
    if len(pending) < min_epochs:
        return False
    epoch_writer(f"{path}/{SNAPSHOTS}")((current or latest_by_key)(spark, path, schema, keys), pending[-1])
    return True


def latest_by_key(spark: SparkSession, path: str, schema, keys) -> DataFrame:
    """Per key, the row written by the newest epoch."""
    df = _read(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    best = F.max_by(F.struct(*values), F.col("epoch"))
    return df.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def newest_records(spark: SparkSession, path: str, schema, keys) -> DataFrame:
    """Per key, the record of a log with the newest landing, whatever batch brought it."""
    values = [f.name for f in schema.fields if f.name not in (*keys, *LANDING)]
    return latest_item_per_key(_read(spark, path, schema), keys, values)


def latest_by_group(spark: SparkSession, path: str, schema, group_keys) -> DataFrame:
    """Per group, all rows written by the newest epoch that wrote that group.

    For sinks that replace a group's whole set of rows at once (for example
    all sessions of one author).
    """
    from pyspark.sql import Window

    df = _read(spark, path, schema)
    newest = F.max("epoch").over(Window.partitionBy(*group_keys))
    return df.withColumn("_newest", newest).where(F.col("epoch") == F.col("_newest")).drop("_newest", "epoch")
