from pyspark.sql import functions as F
import pytest
import datetime as dt
import json

from clipscope.schemas import PAGE_SCHEMA
from clipscope.sources import pages as pg

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)


def _page(pid, key, page_no, status, body, minutes=0, run=1):
    return (pid, run, key, page_no, status, T0 + dt.timedelta(minutes=minutes), body)


def _search_body(ids, token=None):
    # Made-up search response for the test.
    items = [{"id": {"videoId": v}, "snippet": {"title": f"T {v}", "description": "d é",
                                               "publishedAt": "2019-01-01T00:00:00Z",
                                               "channelId": "UCx", "channelTitle": "C"}} for v in ids]
    doc = {"items": items}
    if token:
        doc["nextPageToken"] = token
    return json.dumps(doc)


def test_quarantine_reasons(spark):
    # Made-up pages for the test, including deliberately broken bodies.
    good = _search_body(["a", "b"])
    rows = [
        _page(1, "q/2019", 1, 200, good, 0),
        _page(2, "q/2019", 1, 200, good, 5),          # newer landing: 1 is superseded
        _page(3, "q/2019", 2, 500, '{"error": 1}'),
        _page(4, "q/2019", 2, 200, good[:20]),        # truncated body
        _page(5, "q/2020", 1, 200, '{"kind": "x"}'),  # no items array
        _page(6, "q/2020", 2, 200, '{"items": []}'),  # usable, just empty
        _page(7, "q/2021", 1, 200, None),
    ]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {r["page_id"]: r["reason"] for r in pg.rejected_pages(df, "search").collect()}
    assert got == {1: "superseded", 3: "http_500", 4: "unparsable", 5: "no_items", 7: "unparsable"}
    threads = spark.createDataFrame([_page(8, "vid", 1, 403, '{"error": 403}')], PAGE_SCHEMA)
    assert pg.rejected_pages(threads, "thread").first()["reason"] == "comments_disabled"


def test_search_flatten_round_trip(spark):
    rows = [_page(1, "harbour crossing debate/2019", 1, 200, _search_body(["v1", "v2", "v3"], "tok")),
            _page(2, "harbour crossing debate/2019", 1, 200, _search_body(["v1", "v2", "v3"], "tok"), 60)]
    out = pg.flatten_search_pages(spark.createDataFrame(rows, PAGE_SCHEMA)).orderBy("page_id", "position").collect()
    assert len(out) == 6
    assert [r["video_id"] for r in out[:3]] == ["v1", "v2", "v3"]
    assert out[0]["query"] == "harbour crossing debate" and out[0]["window_year"] == 2019
    assert out[0]["description"] == "d é" and out[2]["position"] == 3


def test_detail_defaults_and_rejections(spark):
    # Made-up detail response for the test.
    items = [
        {"id": "v1", "snippet": {"title": "a", "tags": ["X", "x"]},
         "statistics": {"viewCount": "12", "likeCount": "", "commentCount": "3.5"},
         "contentDetails": {"duration": "PT1M", "definition": "hd"}},
        {"id": "v2", "snippet": {"title": "b"}, "contentDetails": {"duration": "P0D", "definition": "sd"}},
        {"id": "v3", "snippet": {"title": "c"}, "statistics": {"viewCount": "5"}},
        {"snippet": {"title": "no id"}, "contentDetails": {}},
    ]
    df = spark.createDataFrame([_page(1, "v1,v2,v3", 1, 200, json.dumps({"items": items}))], PAGE_SCHEMA)
    out = {r["video_id"]: r for r in pg.flatten_video_details(df).collect()}
    assert set(out) == {"v1", "v2"}
    assert (out["v1"]["view_count"], out["v1"]["like_count"], out["v1"]["comment_count"]) == (12, 0, 0)
    assert out["v1"]["tags"] == ["X", "x"] and out["v2"]["tags"] == []
    assert (out["v2"]["view_count"], out["v2"]["position"]) == (0, 2)
    rejected = {r["position"]: r["reason"] for r in pg.rejected_detail_items(df).collect()}
    assert rejected == {3: "missing_content_details", 4: "missing_id"}


def test_thread_items_take_requested_video(spark):
    # Made-up comment thread for the test.
    items = [{"id": "c1", "snippet": {"topLevelComment": {"id": "c1", "snippet": {
        "authorDisplayName": "@a ", "textDisplay": "Hi &amp; <br>", "likeCount": 4, "publishedAt": "2020-01-01T00:00:00Z"}}}},
        {"id": "c2", "snippet": {"topLevelComment": {"snippet": {"textDisplay": "x"}}}}]
    df = spark.createDataFrame([_page(1, "VID", 1, 200, json.dumps({"items": items})),
                                _page(2, "VID", 2, 403, "{}")], PAGE_SCHEMA)
    out = pg.flatten_comment_threads(df).orderBy("position").collect()
    assert [(r["video_id"], r["comment_id"], r["author"], r["like_count"]) for r in out] == [
        ("VID", "c1", "@a ", 4), ("VID", "c2", None, None)]
    assert out[0]["text"] == "Hi &amp; <br>"


@pytest.mark.parametrize("source", ["search", "detail", "thread"])
def test_one_bad_element_or_trailing_text_costs_only_itself(spark, source):
    from clipscope.sources import pages

    item = '{"id": "x"}' if source != "search" else '{"id": {"videoId": "x"}}'
    bodies = [f'{{"items": [{item}, 7, "text", {item}]}}', '{"items": []} junk}', '{"items": []} {"items": []}', '{"items": []}']
    rows = [(i, 1, f"k{i}", 1, 200, None, b) for i, b in enumerate(bodies)]  # made-up responses
    df = spark.createDataFrame(rows, "page_id long, run_id long, request_key string, page_no int, status int, landed_at timestamp, body string")
    reasons = {r["page_id"]: r["reason"] for r in pages.parse_pages(df, source).collect()}
    assert reasons == {0: None, 1: "unparsable", 2: "unparsable", 3: None}
    items = pages._items(pages.parsed_only(df, source), source).collect()
    assert [(r["position"], r["item"] is not None) for r in items] == [(1, True), (2, False), (3, False), (4, True)]


def test_dates_with_a_trailing_line_break_are_unreadable(spark):
    from clipscope.functions.dates import calendar_date, utc_instant

    df = spark.createDataFrame([("2020-01-02\n", "2020-01-02T03:04:05Z\n")], "d string, t string")
    assert df.select(calendar_date(F.col("d")), utc_instant(F.col("t"))).first() == (None, None)
