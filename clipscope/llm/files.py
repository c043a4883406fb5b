"""Binary files that Spark tasks write to and read from shared storage.

A file appears under a name that only its task attempt uses, and counts only
once the task's rows naming it are in a written table.  Attempts that were lost
or repeated leave files that no table names.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (file, hdfs, s3, gs) or an absolute path."""
    return fs.FileSystem.from_uri(uri)


def fresh_name(folder: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def settled(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written as Parquet and read back: its tasks run once, whatever is asked of it later."""
    spark: SparkSession = df.sparkSession
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
