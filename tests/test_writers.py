import os

from pyspark.sql import functions as F
from clipscope.plans import batch, report
from clipscope.schemas import COMMENT_SCHEMA
from clipscope.sources import json_files as jf

# Made-up comments with awkward characters for the round trip.
ODD_COMMENTS = [
    ("v1", "c1", "Zoë ", "tab\tnewline\nquote\" backslash\\ nul\u0000 end", 3, "2020-01-01T00:00:00Z"),
    ("v1", "c1", "Zoë ", "tab\tnewline\nquote\" backslash\\ nul\u0000 end", 3, "2020-01-01T00:00:00Z"),
    ("v2", "c2", None, "中文 ελληνικά кириллица 😂 \u000b ", 0, None),
    ("v3", "c3", "", "", 0, "junk"),
    ("v4", "c4", "x", None, 0, ""),
]


def test_json_array_round_trip_keeps_every_character(spark, scratch):
    df = spark.createDataFrame(ODD_COMMENTS, COMMENT_SCHEMA).repartition(3)
    n = jf.write_json_array(df, f"{scratch}/c")
    back = jf.read_json_array(spark, f"{scratch}/c", COMMENT_SCHEMA)
    assert n == len(ODD_COMMENTS) == back.count()
    assert back.intersectAll(df).count() == len(ODD_COMMENTS)
    for name in os.listdir(f"{scratch}/c"):
        if name.startswith("part-"):
            text = open(f"{scratch}/c/{name}", encoding="utf-8").read()
            assert text.startswith("[") and text.rstrip().endswith("]")


def test_json_array_never_writes_over_files(spark, scratch):
    import pytest

    df = spark.createDataFrame(ODD_COMMENTS, COMMENT_SCHEMA)
    jf.write_json_array(df, f"{scratch}/c")
    with pytest.raises(Exception):
        jf.write_json_array(df.limit(2), f"{scratch}/c")
    assert jf.read_json_array(spark, f"{scratch}/c", COMMENT_SCHEMA).count() == len(ODD_COMMENTS)


def test_export_replaces_earlier_export(spark, odd, scratch):
    first = report.partitioned_comment_export(spark, odd, out_dir=f"{scratch}/e")
    second = report.partitioned_comment_export(spark, odd, out_dir=f"{scratch}/e")
    total = spark.read.parquet(f"{odd}/video_comments.parquet").count()
    assert first.agg(F.sum("rows")).first()[0] == total
    assert sorted(first.collect(), key=repr) == sorted(second.collect(), key=repr)
    assert first.where(F.col("year").isNull()).count() == 1


def test_report_side_tables_equal_the_queries(spark, odd, scratch):
    facts = report.analysis_report(spark, odd, out_dir=f"{scratch}/r").first()
    for name, job in [("monthly_video_volume", batch.monthly_video_volume),
                      ("monthly_stance_pivot", batch.monthly_stance_pivot),
                      ("daily_sentiment", batch.daily_sentiment),
                      ("top_channels", batch.top_channels),
                      ("stance_distribution", batch.stance_distribution)]:
        written = _rounded(spark.read.parquet(f"{scratch}/r/{name}"))
        assert written == _rounded(job(spark, odd)), name
        assert [f.simpleString() for f in spark.read.parquet(f"{scratch}/r/{name}").schema.fields] == [
            f.simpleString() for f in job(spark, odd).schema.fields], name
    dist = batch.dominant_stance(spark, odd).first()
    assert (facts["top_stance"], facts["top_stance_count"]) == (dist["stance"], dist["comment_count"])


def _rounded(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def test_corpus_build_reports_records_written(spark, odd, scratch):
    from clipscope.plans import corpus

    comments = corpus.collect_corpus(spark, odd, out_dir=f"{scratch}/c")
    counts = {r["table_name"]: r["records"] for r in spark.read.parquet(f"{scratch}/c/record_counts").collect()}
    assert counts["comments"] == comments.count()
    assert counts["videos"] == spark.read.parquet(f"{scratch}/c/videos").count()
    assert counts["quarantine"] == spark.read.parquet(f"{scratch}/c/quarantine").count() > 0


def test_detail_flattening_quarantines_rejected_items(spark, odd, scratch):
    from clipscope.sources import pages

    from clipscope.sources import store

    out = batch.flatten_video_details(spark, odd, quarantine_dir=f"{scratch}/q")
    rejected = store.read_current(spark, f"{scratch}/q")
    expected = pages.rejected_detail_items(spark.read.parquet(f"{odd}/detail_pages.parquet"))
    assert sorted(rejected.collect()) == sorted(expected.collect())
    assert set(r["reason"] for r in rejected.collect()) <= {"missing_id", "missing_content_details", "null_item"}
    assert out.count() > 0
