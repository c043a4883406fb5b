"""Saved JSON files, upserts over several runs, pages to fetch again, and rejected items.

All pages and records here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clipscope.operators import stance_reports
from clipscope.plans import corpus, report, upserts
from clipscope.schemas import COMMENT_COLUMNS, COMMENT_SCHEMA, PAGE_SCHEMA
from clipscope.sources import json_files as jf
from clipscope.sources.tables import StanceLexicon

T0 = dt.datetime(2025, 7, 1)


def page(number, key, page_no, body, status=200, run=1, minutes=0):
    return (number, run, key, page_no, status, T0 + dt.timedelta(minutes=minutes), body if isinstance(body, str) else json.dumps(body))


def threads(*comments, token=None):
    items = [{"id": c, "snippet": {"topLevelComment": {"id": c, "snippet": {
        "authorDisplayName": "a", "textDisplay": f"{c} tunnel", "likeCount": likes, "publishedAt": "2020-01-01T00:00:00Z"}}}}
        for c, likes in comments]
    return {"items": items} | ({"nextPageToken": token} if token else {})


def details(*ids):
    return {"items": [{"id": v, "contentDetails": {"duration": "PT1M"}} for v in ids]}


def hits(*ids, token=None):
    return {"items": [{"id": {"videoId": v}} for v in ids]} | ({"nextPageToken": token} if token else {})


# ---- saved JSON arrays ---------------------------------------------------------------

RECORDS = [{"text": f'line\nbreak {i} "quoted" ], }}, {{ \\ Zoë 中  ', "like_count": i, "author": {"deep": [1, {"x": i}]} if i % 3 else None}
           for i in range(2000)] + [{}, {"like_count": 7}, {}]


@pytest.mark.parametrize("layout", [{"indent": 2}, {"indent": 4, "ensure_ascii": False}, {"indent": "\t", "sort_keys": True}, {}])
def test_one_indented_array_is_shared_by_many_tasks(spark, scratch, layout):
    with open(f"{scratch}/saved.json", "w", encoding="utf-8") as f:
        json.dump(RECORDS, f, **layout)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        rows = jf.read_saved_array(spark, f"{scratch}/saved.json", "text string, like_count long")
        tasks = rows.rdd.getNumPartitions()
        got = [(r.text, r.like_count) for r in rows.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got, key=repr) == sorted([(r.get("text"), r.get("like_count")) for r in RECORDS], key=repr)
    assert tasks > 5 if layout else tasks == 1


def test_an_array_that_is_cut_off_fails_the_read(spark, scratch):
    text = json.dumps(RECORDS[:3], indent=2)
    with open(f"{scratch}/cut.json", "w") as f:
        f.write(text[: text.rindex('"like_count"')])  # deliberately corrupted
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        jf.read_saved_array(spark, f"{scratch}/cut.json", "text string, like_count long").collect()


def test_report_from_saved_files(spark, odd, scratch):
    lines = [{"comment_id": "1", "text": "A tunnel"}, {"text": "Tunnel!", "extra": 1}, {"text": None}]
    for name, rows in (("videos", []), ("comments", lines), ("none", [])):
        with open(f"{scratch}/{name}.json", "w") as f:
            json.dump(rows, f, indent=4)
    facts = report.saved_json_report(spark, f"{scratch}/videos.json", f"{scratch}/comments.json", odd, f"{scratch}/a").first()
    assert (facts.video_count, facts.comment_count) == (0, 3)
    assert spark.read.parquet(f"{scratch}/a/stance_distribution").agg(F.sum("comment_count")).first()[0] == 3
    empty = report.saved_json_report(spark, f"{scratch}/videos.json", f"{scratch}/none.json", odd, f"{scratch}/b").first()
    assert tuple(empty) == (0, 0, None, None)


# ---- upserts and the refreshed report ------------------------------------------------

def corpus_folder(spark, base, pages, comments=(("v", "saved", "a", "bridge", 1, None),)):
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{base}/thread_pages.parquet")
    spark.createDataFrame(list(comments), COMMENT_SCHEMA).write.parquet(f"{base}/video_comments.parquet")
    return base


def test_landed_records_survive_the_retirement_of_their_pages(spark, scratch):
    table = f"{scratch}/merged"
    first = corpus_folder(spark, f"{scratch}/1", [page(1, "v", 1, threads(("old", 1), ("twice", 5)), minutes=9)])
    second = corpus_folder(spark, f"{scratch}/2", [page(2, "v", 1, threads(("new", 2), ("twice", 3)), minutes=3)])
    upserts.upsert_comment_records(spark, first, table)
    merged = upserts.upsert_comment_records(spark, second, table)
    assert merged.columns == COMMENT_COLUMNS
    likes = {r.comment_id: r.like_count for r in merged.collect()}
    assert likes == {"saved": 1, "old": 1, "new": 2, "twice": 5}  # the newest landing wins, whatever the order of arrival
    assert {r.comment_id: r.like_count for r in upserts.upsert_comment_records(spark, second, table).collect()} == likes


def test_refreshed_report_counts_merged_and_new_records(spark, odd, scratch):
    row = report.refresh_corpus_report(spark, odd, f"{scratch}/r").first()
    again = report.refresh_corpus_report(spark, odd, f"{scratch}/s").first()
    assert row == again
    merged = upserts.upsert_comment_records(spark, odd, f"{scratch}/c")
    saved = {(r.video_id, r.comment_id) for r in spark.read.parquet(f"{odd}/video_comments.parquet").collect()}
    keys = [(r.video_id, r.comment_id) for r in merged.collect()]
    assert (row.comment_count, row.new_comments) == (len(keys), len(set(keys) - saved))
    assert spark.read.parquet(f"{scratch}/r/stance_distribution").agg(F.max("comment_count")).first()[0] == row.top_stance_count


# ---- corpus builds ---------------------------------------------------------------------

def test_missing_pages(spark, scratch):
    tables = {
        "search": [page(1, "q/2020", 1, hits("a", "b", "c", "d", token="t")), page(2, "q/2020", 2, "cut off {"),
                   page(3, "q/2021", 1, hits(*(f"x{i}" for i in range(50)), token="t"), run=2)],  # enough hits: no second page
        "detail": [page(4, "a,b", 1, details("a")), page(5, ",".join(f"x{i}" for i in range(50)), 1, details(), run=2)],
        "thread": [page(6, "a", 1, threads(("1", 1), token="t")), page(7, "a", 2, "{}", 500), page(8, "a", 2, "{}", 429, minutes=5),
                   page(9, "b", 1, "{}", 403), page(10, "c", 1, threads(("2", 1), token="t")),
                   *(page(20 + i, f"x{i}", 1, threads(), run=2) for i in range(50))],
    }
    for source, rows in tables.items():
        spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{scratch}/{source}_pages.parquet")
    got = {tuple(r) for r in corpus.missing_pages(*corpus.parsed_tables(spark, scratch, f"{scratch}/out")).collect()}
    assert got == {
        ("search", 1, "q/2020", 2, "failed", 1, 200),
        ("detail", 1, "c", 1, "not_landed", 0, None), ("detail", 1, "d", 1, "not_landed", 0, None),
        ("thread", 1, "a", 2, "failed", 2, 429), ("thread", 1, "c", 2, "not_landed", 0, None),
        ("thread", 1, "d", 1, "not_landed", 0, None),
    }


def test_build_counts_equal_the_written_tables_after_a_second_build(spark, odd, scratch):
    first = sorted(corpus.corpus_build_counts(spark, odd, f"{scratch}/t").collect())
    assert first == sorted(corpus.corpus_build_counts(spark, odd, f"{scratch}/t").collect())
    built = {name: spark.read.parquet(f"{scratch}/t/gen=000002/{name}").count() for name in corpus.BUILT_TABLES}
    assert {r.table_name: r.records for r in first} == built


def test_rejected_detail_items(spark, scratch):
    items = [{"id": "a", "contentDetails": {}}, {"id": "b"}, {"contentDetails": {}}, "text", None, {"id": "c", "contentDetails": 5}]
    spark.createDataFrame([page(1, "a", 3, {"items": items}), page(2, "b", 1, {}), page(3, "c", 1, "{", 200)],
                          PAGE_SCHEMA).write.parquet(f"{scratch}/detail_pages.parquet")
    got = corpus.detail_item_quarantine(spark, scratch, f"{scratch}/out").orderBy("position").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, 3, 2, "b", "missing_content_details"), (1, 1, 3, 3, None, "missing_id"), (1, 1, 3, 4, None, "missing_id"),
        (1, 1, 3, 5, None, "missing_id"), (1, 1, 3, 6, "c", "missing_content_details")]


# ---- lexicons ------------------------------------------------------------------------------

def test_a_phrase_under_two_labels_counts_once_for_each(spark):
    comments = spark.createDataFrame([("a toll",), ("toll tunnel",)], "text string")
    phrases = [("A", "toll"), ("B", "toll"), ("B", "tunnel")]
    got = stance_reports.stance_phrase_hits(comments, StanceLexicon({"A": ("toll",), "B": ("toll", "tunnel")}),
                                            spark.createDataFrame(phrases, "label string, phrase string"))
    assert {tuple(r) for r in got.collect()} == {("A", "toll", 2, 0), ("B", "toll", 2, 1), ("B", "tunnel", 1, 1)}
