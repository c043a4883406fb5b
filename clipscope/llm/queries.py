"""Corpus jobs ``(spark, base_dir) -> DataFrame`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipscope.llm import bpe, toxicity
from clipscope.llm.byte_bpe import byte_token_digests
from clipscope.llm.contamination import find_items
from clipscope.llm.html_text import extract_main_text
from clipscope.llm.near_duplicates import near_duplicate_groups
from clipscope.llm.nearest_vectors import nearest
from clipscope.llm.repeated_passages import delete_repeated_passages
from clipscope.llm.sharding import write_shards
from clipscope.llm.token_alignment import token_link_counts
from clipscope.llm.token_files import ids_crc32, read_documents, write_token_files
from clipscope.llm.warc import read_records, write_archives
from clipscope.paths import run_dir

#: The tokenizer whose ids the corpus jobs write.
TOKENIZER = "word_bpe_49k.json"
#: Ranks of a byte-level vocabulary for many languages, and the two vocabularies whose tokens are aligned.
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Documents with at least this toxicity score count as toxic.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of ids and decoded text."""
    return bpe.token_digests(_table(spark, base_dir, "documents"), bpe.tokenizer_path(TOKENIZER))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to indexed files and read them back; place, count and checksum of each."""
    files = write_token_files(_table(spark, base_dir, "documents"), run_dir(spark, "token-files"),
                              bpe.tokenizer_path(TOKENIZER), end_id=2)
    return read_documents(files).select(
        "doc_id", "start", F.size("token_ids").cast("long").alias("n_tokens"), ids_crc32("token_ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, each distinct payload once, and read all records back."""
    index = write_archives(_table(spark, base_dir, "pages"), run_dir(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document to one of 64 shards by its id; the written documents with their shard."""
    shards = [f"shard-{i:03d}" for i in range(64)]
    return write_shards(_table(spark, base_dir, "documents"), ["doc_id"], shards, run_dir(spark, "shards"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    texts = extract_main_text(_table(spark, base_dir, "pages"), run_dir(spark, "page-texts"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels no training sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_toxicity(spark: SparkSession, base_dir: str) -> toxicity.WordScorer:
    """A scorer trained on the labelled documents that are not held out."""
    labels = _table(spark, base_dir, "labels").where("toxic is not null").where(~held_out()).select("doc_id", "toxic")
    return toxicity.fit(labels, _table(spark, base_dir, "documents").select("doc_id", "text"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out of training."""
    scored = _table(spark, base_dir, "documents").select("doc_id", "text").withColumn(
        "score", toxicity.toxicity_score("text", train_toxicity(spark, base_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same; one of each group is kept."""
    groups = near_duplicate_groups(_table(spark, base_dir, "documents"), run_dir(spark, "near-duplicates"), words=3, percent=85)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier text has."""
    return delete_repeated_passages(_table(spark, base_dir, "documents"), run_dir(spark, "repeated-passages"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with the passage and its similarity."""
    return find_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest(_table(spark, base_dir, "embeddings"), "id % 20 = 0")


def token_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where two tokenizers agree on every document, and how common its linked token pairs are in the corpus."""
    return token_link_counts(_table(spark, base_dir, "documents"), *map(bpe.tokenizer_path, ALIGNED),
                             run_dir(spark, "token-alignments"))


def byte_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document at the level of bytes; token counts and digests of ids and bytes."""
    return byte_token_digests(_table(spark, base_dir, "documents"), bpe.tokenizer_path(BYTE_RANKS))
