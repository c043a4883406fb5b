import datetime as dt

from clipscope.operators import upsert as up
from clipscope.schemas import COMMENT_SCHEMA, VIDEO_SCHEMA
from clipscope.sources import store

T0 = dt.datetime(2025, 7, 1)


def _video(vid, views, title="t", likes=0):
    return (vid, title, None, "2020-01-01T00:00:00Z", "UC", "C", [], views, likes, 0, "PT1M", "hd")


ITEM_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VIDEO_SCHEMA.fields) + (
    ", page_id bigint, position int, landed_at timestamp"
)


def _items(spark, rows):
    """Landed detail items: (video row, page id, position, hours after T0)."""
    return spark.createDataFrame(
        [(*v, page, pos, T0 + dt.timedelta(hours=h)) for v, page, pos, h in rows], ITEM_DDL
    )


def test_video_merge_priorities_and_idempotence(spark):
    saved = spark.createDataFrame([_video("a", 10), _video("a", 30, "z"), _video("a", 30, "b"), _video("b", 5)], VIDEO_SCHEMA)
    items = _items(spark, [(_video("b", 7, "old"), 1, 1, 5), (_video("b", 6, "new"), 2, 1, 9),
                           (_video("c", 1, "only"), 3, 1, 1)])
    merged = up.merge_video_records(saved, items)
    got = {r["video_id"]: (r["title"], r["view_count"]) for r in merged.collect()}
    assert got == {"a": ("b", 30), "b": ("new", 6), "c": ("only", 1)}
    again = up.merge_video_records(merged, items)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_comment_merge(spark):
    saved = spark.createDataFrame([("v", "c1", "x", "t", 1, "p"), ("v", "c1", "a", "t", 1, "p"),
                                   ("v", "c2", "x", "t", 9, "p")], COMMENT_SCHEMA)
    items = spark.createDataFrame([("v", "c2", "new", "t2", 10, "p2", 5, 1, T0)],
                                  "video_id string, comment_id string, author string, text string, like_count bigint, "
                                  "published_at string, page_id bigint, position int, landed_at timestamp")
    got = {r["comment_id"]: (r["author"], r["like_count"]) for r in up.merge_comment_records(saved, items).collect()}
    assert got == {"c1": ("a", 1), "c2": ("new", 10)}


def test_generations_survive_failed_writes(spark, scratch):
    table = f"{scratch}/t"
    assert store.read_current(spark, table) is None
    store.replace_table(spark.range(3), table)
    store.replace_table(spark.range(5), table)
    assert store.read_current(spark, table).count() == 5
    # A generation without the success marker (an interrupted write) is ignored.
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/gen=000003")
    assert store.read_current(spark, table).count() == 5
