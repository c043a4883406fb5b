"""Where jobs put the tables they write.

Jobs that write (exports, upserts, streaming sinks and their checkpoints) write
below one shared root.  The root is the folder the cluster names in
``spark.checkpoint.dir``: on a cluster that is shared storage every executor can
reach, so written tables and streaming progress survive the loss of any
executor.  A caller may always pass an explicit folder instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "clipscope"


def output_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "No shared folder for written tables: set spark.checkpoint.dir "
            "(or pass an explicit output folder to the job)."
        )
    return f"{root.rstrip('/')}/{_SUBDIR}"


def dataset_key(base_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def dataset_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """A stable folder for a job's long-lived tables over one input folder."""
    return f"{output_root(spark)}/{dataset_key(base_dir)}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (streaming sinks, checkpoints, exports)."""
    return f"{output_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
