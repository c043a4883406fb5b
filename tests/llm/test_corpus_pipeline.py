import os
from unittest.mock import Mock

import pyarrow as pa
import pytest

import corpus_pipeline
from clipscope.llm import bpe, near_duplicates, repeated_passages


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    result = corpus_pipeline.run(spark, base)
    assert result.columns == [*docs.columns, "token_ids", "decoded_text"]
    ids = [r["doc_id"] for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) < {r["doc_id"] for r in docs.collect()}
    assert len(ids) > 100


@pytest.mark.parametrize("stage", [repeated_passages.find_stretches, lambda docs: near_duplicates.sketch_documents(docs, 5)])
def test_comparing_documents_frees_what_earlier_stages_kept_in_the_worker(spark, stage):
    docs = Mock(sparkSession=spark)  # hands out the function that Spark would run in its workers
    docs.mapInArrow = docs.select.return_value.mapInArrow = lambda function, schema: function
    bpe.per_worker(str.upper, "kept by an earlier stage")
    empty = pa.RecordBatch.from_pylist([], pa.schema([("doc_id", pa.int64()), ("text", pa.string())]))
    list(stage(docs)(iter([empty])))
    assert not bpe._PER_WORKER
