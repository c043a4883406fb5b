"""Replacing a table in place, safely across failures and re-runs.

A table folder holds numbered generations ``gen=000001``, ``gen=000002``...
Each replacement writes the next generation; Spark's committer marks a
finished write with ``_SUCCESS``.  Readers take the newest finished
generation, so a write that fails half-way is never seen; a re-run writes
the next number.  Nothing is ever removed: older and unfinished generations
are left for the caller's retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished_generations(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    gens = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("gen="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                gens.append(int(name[4:]))
    return sorted(gens)


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    gens = finished_generations(spark, table_dir)
    return f"{table_dir.rstrip('/')}/gen={gens[-1]:06d}" if gens else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def _all_generations(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()[4:]) for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith("gen="))


def next_generation_path(spark: SparkSession, table_dir: str) -> str:
    """The folder for a new generation, numbered after every existing one."""
    gens = _all_generations(spark, table_dir)
    return f"{table_dir.rstrip('/')}/gen={(gens[-1] + 1) if gens else 1:06d}"


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next generation of ``table_dir`` and return its path."""
    path = next_generation_path(df.sparkSession, table_dir)
    df.write.mode("errorifexists").parquet(path)
    return path
