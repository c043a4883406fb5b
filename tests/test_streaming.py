import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

from clipscope.schemas import COMMENT_SCHEMA, PAGE_SCHEMA
from clipscope.streaming import jobs as sj
from clipscope.streaming import sinks

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)


def _thread_page(pid, vid, page_no, comments, minutes, status=200):
    # Made-up comment thread pages for the test.
    items = [{"id": cid, "snippet": {"topLevelComment": {"id": cid, "snippet": {
        "authorDisplayName": a, "textDisplay": t, "likeCount": n, "publishedAt": ts}}}}
        for cid, a, t, n, ts in comments]
    return (pid, 1, vid, page_no, status, T0 + dt.timedelta(minutes=minutes), json.dumps({"items": items}))


# Made-up landed pages for the test; page 5 has a deliberately cut-off body.
PAGES = [
    _thread_page(1, "v1", 1, [("c1", "@a", "first", 1, "2020-01-01T10:00:00Z"),
                             ("c2", "@b", "second", 0, "2020-01-01T10:20:00Z")], 0),
    _thread_page(2, "v1", 1, [("c1", "@a", "first edited", 5, "2020-01-01T10:00:00Z")], 90),
    _thread_page(3, "v2", 1, [("c3", "@a", "other", 2, "2020-01-01T11:05:00Z")], 30),
    (4, 1, "v3", 1, 403, T0, '{"error": "disabled"}'),
    (5, 1, "v4", 1, 200, T0, '{"items": [{"id": "x"'),
]


def _land(spark, folder, name, rows, schema, parts):
    """Write ``rows`` as ``parts`` files of table ``name`` inside ``folder``."""
    path = os.path.join(folder, f"{name}.parquet")
    for i, chunk in enumerate(parts):
        spark.createDataFrame([rows[j] for j in chunk], schema).coalesce(1).write.mode("append").parquet(path)
    return path


def test_thread_ingest_newest_landing_wins_across_restarts(spark, scratch):
    # Newest page (id 2) arrives in the first batch, the older one later.
    base = os.path.join(scratch, "in")
    _land(spark, base, "thread_pages", PAGES, PAGE_SCHEMA, [[1, 3], [0], [2, 4]])
    one = sj.stream_thread_ingest(spark, base, f"{scratch}/a/sink", f"{scratch}/a/ck")
    got = {(r["video_id"], r["comment_id"]): (r["text"], r["like_count"], r["page_id"]) for r in one.collect()}
    assert got == {("v1", "c1"): ("first edited", 5, 2), ("v1", "c2"): ("second", 0, 1), ("v2", "c3"): ("other", 2, 3)}
    quarantine = spark.read.parquet(f"{scratch}/a/sink/quarantine").select("page_id", "reason").collect()
    assert sorted((r["page_id"], r["reason"]) for r in quarantine) == [(4, "comments_disabled"), (5, "unparsable")]

    # Stop after part of the input, land the rest, restart from saved progress.
    base2 = os.path.join(scratch, "in2")
    _land(spark, base2, "thread_pages", PAGES, PAGE_SCHEMA, [[1, 3]])
    sj.stream_thread_ingest(spark, base2, f"{scratch}/b/sink", f"{scratch}/b/ck")
    _land(spark, base2, "thread_pages", PAGES, PAGE_SCHEMA, [[0], [2, 4]])
    two = sj.stream_thread_ingest(spark, base2, f"{scratch}/b/sink", f"{scratch}/b/ck")
    again = sj.stream_thread_ingest(spark, base2, f"{scratch}/b/sink", f"{scratch}/b/ck")
    assert sorted(two.collect()) == sorted(one.collect()) == sorted(again.collect())
    assert not any("state" in folders for _, folders, _ in os.walk(f"{scratch}/b/ck"))  # the log needs no state store


def test_a_compacted_log_still_takes_late_pages(spark, scratch):
    schema, key = sj.INGESTED_COMMENT_SCHEMA, sj.COMMENT_KEY
    sink = f"{scratch}/log"
    for epoch, (comment, likes, hours) in enumerate([("a", 1, 5), ("b", 2, 1), ("a", 9, 3), ("b", 3, 7)]):
        row = ("v", comment, "x", "t", likes, None, T0 + dt.timedelta(hours=hours), 1, 1)
        sinks.epoch_writer(sink)(spark.createDataFrame([row], schema), epoch)
        if epoch == 1:
            assert sinks.compact(spark, sink, schema, key, min_epochs=2, current=sinks.newest_records)
    got = {r.comment_id: r.like_count for r in sinks.newest_records(spark, sink, schema, key).collect()}
    assert got == {"a": 1, "b": 3}


# Made-up comments for the test.
COMMENTS = [
    ("v1", "c1", "@a", "tunnel now", 0, "2020-01-01T10:00:00Z"),
    ("v1", "c2", "@a", "bridge", 0, "2020-01-01T10:29:59Z"),
    ("v2", "c3", "@a", "x", 0, "2020-01-01T10:59:58Z"),
    ("v1", "c4", "@a", "y", 0, "2020-01-01T11:29:57Z"),
    ("v1", "c5", "@b", "z", 0, "2020-01-03T00:00:00.5Z"),
    ("v1", "c8", "@b", "z", 0, "2020-01-03T00:30:00.5Z"),
    ("v1", "c6", None, "z", 0, "2020-01-03T00:00:00Z"),
    ("v1", "c7", "@b", "z", 0, "junk"),
    ("v1", "c7", "@b", "z", 0, "junk"),
]


def _lexicons(spark, base):
    _land(spark, base, "stance_phrases", [("Pro-Tunnel", "tunnel"), ("Pro-Bridge", "bridge")], "label string, phrase string", [[0, 1]])
    _land(spark, base, "polarity_words", [("good", 0.5)], "word string, polarity double", [[0]])
    _land(spark, base, "intensifier_words", [("very", 1.5)], "word string, factor double", [[0]])
    _land(spark, base, "negator_words", [("not",)], "word string", [[0]])


def test_author_sessions_merge_late_bridging_comment(spark, scratch):
    base = os.path.join(scratch, "in")
    # The bridging comment c3 arrives last and joins the two earlier sessions.
    _land(spark, base, "video_comments", COMMENTS, COMMENT_SCHEMA, [[0, 1], [3, 4, 5, 6, 7, 8], [2]])
    out = sj.stream_author_sessions(spark, base, f"{scratch}/s", f"{scratch}/ck").orderBy("author", "session_start").collect()
    # @b's comments are exactly 30 minutes apart, so they are two sessions.
    assert [(r["author"], r["comment_rows"], r["video_count"]) for r in out] == [("@a", 4, 2), ("@b", 1, 1), ("@b", 1, 1)]
    assert out[0]["session_end"] - out[0]["session_start"] == dt.timedelta(minutes=30, seconds=5397)


def test_monthly_and_sliding_counts_match_batch(spark, scratch):
    base = os.path.join(scratch, "in")
    _lexicons(spark, base)
    _land(spark, base, "video_comments", COMMENTS, COMMENT_SCHEMA, [[0, 1, 2], [3, 4], [5, 6, 7]])
    from clipscope.plans import batch

    streamed = sj.stream_monthly_stance_counts(spark, base, f"{scratch}/m", f"{scratch}/mck")
    assert sorted(streamed.collect(), key=repr) == sorted(batch.monthly_stance_counts(spark, base).collect(), key=repr)
    sliding = sj.stream_sliding_stance_counts(spark, base, f"{scratch}/w", f"{scratch}/wck")
    rows = sliding.collect()
    assert sum(r["comment_count"] for r in rows) == 7 * 7
    starts = {r["window_start"] for r in rows}
    assert min(starts) == dt.datetime(2019, 12, 26) and all(s.hour == 0 for s in starts)
    assert sliding.where(F.col("stance") == "Pro-Tunnel").agg(F.sum("comment_count")).first()[0] == 7


def test_author_sessions_resume_after_restart(spark, scratch):
    one_base = os.path.join(scratch, "one")
    _land(spark, one_base, "video_comments", COMMENTS, COMMENT_SCHEMA, [[0, 1], [3, 4, 5, 6, 7, 8], [2]])
    one = sj.stream_author_sessions(spark, one_base, f"{scratch}/a", f"{scratch}/ack").collect()
    two_base = os.path.join(scratch, "two")
    _land(spark, two_base, "video_comments", COMMENTS, COMMENT_SCHEMA, [[0, 1]])
    sj.stream_author_sessions(spark, two_base, f"{scratch}/b", f"{scratch}/bck")
    _land(spark, two_base, "video_comments", COMMENTS, COMMENT_SCHEMA, [[3, 4, 5, 6, 7, 8], [2]])
    two = sj.stream_author_sessions(spark, two_base, f"{scratch}/b", f"{scratch}/bck").collect()
    assert sorted(one, key=repr) == sorted(two, key=repr)


def test_compaction_keeps_the_current_table(spark, scratch):
    schema = spark.createDataFrame([], "k string, v bigint").schema
    path = f"{scratch}/sink"
    for epoch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]):
        sinks.epoch_writer(path)(spark.createDataFrame(rows, schema), epoch)
        if epoch == 2:
            assert sinks.compact(spark, path, schema, ["k"], min_epochs=3)
            assert not sinks.compact(spark, path, schema, ["k"], min_epochs=3)
    got = {r["k"]: r["v"] for r in sinks.latest_by_key(spark, path, schema, ["k"]).collect()}
    assert got == {"a": 2, "b": 4, "c": 3}


def test_author_sessions_do_not_depend_on_chunk_size(spark, scratch):
    base = os.path.join(scratch, "in")
    _land(spark, base, "video_comments", COMMENTS, COMMENT_SCHEMA, [[0, 1, 2, 3, 4, 5, 6, 7, 8]])
    whole = sj.stream_author_sessions(spark, base, f"{scratch}/a", f"{scratch}/ack").collect()
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        small = sj.stream_author_sessions(spark, base, f"{scratch}/b", f"{scratch}/bck").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert sorted(whole, key=repr) == sorted(small, key=repr)
    assert sum(r["comment_rows"] for r in whole) == 6


def _without_last_commits(folder, copy):
    """The checkpoint as a crash leaves it when a batch was written but not yet recorded as done."""
    shutil.copytree(folder, copy)
    kept = f"{copy}-before-crash"

    def last_commit(path, names):
        numbers = [int(n) for n in names if n.isdigit()]
        return [n for n in names if os.path.basename(path) == "commits" and numbers and n.strip(".").split(".")[0] == str(max(numbers))]

    shutil.copytree(copy, kept, ignore=last_commit)
    return kept


def test_streams_restart_after_a_crash_between_write_and_commit(spark, scratch, sf001):
    jobs = [sj.stream_thread_ingest, sj.stream_detail_upsert, sj.stream_monthly_stance_counts, sj.stream_hourly_comment_volume,
            sj.stream_sliding_stance_counts, sj.stream_author_sessions, sj.stream_landing_health]
    small = sf001.replace("sf0.01", "sf0.001")
    for job in jobs:
        root = f"{scratch}/{job.__name__}"
        before = sorted(map(str, job(spark, small, f"{root}/sink", f"{root}/ck").collect()))
        crashed = _without_last_commits(f"{root}/ck", f"{root}/copy")
        assert sorted(map(str, job(spark, small, f"{root}/sink", crashed).collect())) == before, job.__name__
