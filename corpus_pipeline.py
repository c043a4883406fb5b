"""Preparing a document corpus for language-model training, stage by stage.

``STAGES`` are applied in order.  Each takes the documents that the one before
kept, as a written table, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipscope.llm import bpe, queries, toxicity
from clipscope.llm.contamination import find_items
from clipscope.llm.files import settled
from clipscope.llm.near_duplicates import near_duplicate_groups
from clipscope.llm.repeated_passages import delete_repeated_passages
from clipscope.paths import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    scorer = queries.train_toxicity(spark, sf_dir)
    return docs.where(toxicity.toxicity_score("text", scorer) < queries.TOXIC_FROM)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those of which nothing is left go."""
    cut = delete_repeated_passages(docs, run_dir(spark, "repeated-passages"))
    left = cut.where((F.col("cut_words") == 0) | (F.col("text") != ""))
    changed = F.when(F.col("cut_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), run_dir(spark, "near-duplicates"))
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_items(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and decoded text."""
    return bpe.encode_and_decode(docs, bpe.tokenizer_path(queries.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written below the shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = settled(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
