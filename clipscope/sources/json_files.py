"""JSON files: multi-line JSON arrays (as the collector saves them) and partitioned JSON records.

Spark reads a JSON array file whole, so one huge array would be one task.
``write_json_array`` therefore writes one pretty-printed array per partition:
every part file is a complete JSON array of objects keyed by column name, the
parts are written in parallel, and ``read_json_array`` reads the folder back
with a declared schema (``multiLine``), one task per part.
``read_saved_array`` shares one indented array file among many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_array(df: DataFrame, path: str) -> int:
    """Write ``df`` as pretty-printed JSON arrays (one per part file) into a new folder; returns rows written."""
    # Defined here so that it is shipped to Python workers with the job.
    def _wrap_as_array(batches):
        """Turn a partition's JSON objects into the lines of one JSON array."""
        import pandas as pd

        opened = False
        pending = None
        for batch in batches:
            values = batch["json"]
            if len(values) == 0:
                continue
            if not opened:
                yield pd.DataFrame({"value": ["["]})
                opened = True
            if pending is not None:
                yield pd.DataFrame({"value": [pending + ","]})
            body = values.iloc[:-1] + ","
            if len(body):
                yield pd.DataFrame({"value": body.to_numpy()})
            pending = values.iloc[-1]
        if opened:
            yield pd.DataFrame({"value": [pending, "]"]})

    obs = Observation("json_array_rows")
    objects = df.observe(obs, F.count(F.lit(1)).alias("rows")).select(
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"pretty": "true", "ignoreNullFields": "false"}).alias("json")
    )
    lines = objects.mapInPandas(_wrap_as_array, "value string")
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return int(obs.get.get("rows", 0))


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of JSON array files with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def _object_start(spark: SparkSession, path: str) -> str | None:
    """The line break, indentation and brace that begin each object of an indented array; None for other layouts."""
    first = spark.read.text(path).where(F.trim("value") != "").head(2)
    if len(first) == 2 and first[0].value.strip("\ufeff \t\r") == "[" and first[1].value.lstrip().startswith("{"):
        return "\n" + first[1].value[: first[1].value.index("{")] + "{"
    return None


def read_saved_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read indented JSON arrays of objects, a file or a folder of files, with several tasks per file.

    Line breaks inside JSON strings are always escaped, and nested objects are
    indented further.  So the line that opens an object of the array is found from any place in the
    file, and Spark can split the file at these lines.  Absent keys read as
    null; a record that is cut off or malformed fails the read.  Arrays in
    another layout (all in one line, for example) are read whole, one task per file.
    """
    start = _object_start(spark, path)
    if start is None:
        return read_json_array(spark, path, schema)
    pieces = spark.read.option("lineSep", start).text(path)
    # What stands before the first object is only the opening bracket; after each object comes a comma or the closing one.
    objects = pieces.where(~F.col("value").rlike(r"^[\s\x{feff}]*\[[\s\]]*\z")).select(
        F.concat(F.lit("{"), F.rtrim("value", F.lit(" \t\r\n,]"))).alias("json"))
    return objects.select(F.from_json("json", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*")


def write_partitioned_json(df: DataFrame, path: str, partition_cols) -> None:
    """Write JSON records partitioned by ``partition_cols`` into a new folder ``path``."""
    df.write.mode("errorifexists").partitionBy(*partition_cols).json(path)


def read_partitioned_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
