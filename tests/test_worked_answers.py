"""Small inputs, made up for these tests, with answers worked out by hand."""

import datetime as dt

import pytest

from clipscope.operators import quality, trends

COMMENT = "video_id string, comment_id string, author string, text string, like_count long, published_at string"


def test_copied_comments_count_distinct_comments_authors_and_videos(spark):
    rows = [
        ("v1", "a", "ann", "Build  the BRIDGE", 0, "2020-01-02T00:00:00Z"),
        ("v1", "a", "ann", "Build  the BRIDGE", 0, "2020-01-02T00:00:00Z"),  # fetched twice: no copy
        ("v2", "b", None, " build the bridge\n", 0, "2020-01-01T00:00:00.500Z"),
        ("v2", "c", "bob", "build the bridge", 0, "yesterday"),
        ("v2", "d", "bob", "build the bridge!", 0, None),
        ("v3", "e", "bob", " \t", 0, None), ("v3", "f", "bob", "", 0, None), ("v3", "g", "bob", None, 0, None),
    ]
    got = [tuple(r) for r in quality.copied_comments(spark.createDataFrame(rows, COMMENT)).collect()]
    assert got == [("build the bridge", 3, 2, 2, dt.datetime(2020, 1, 1, 0, 0, 0, 500_000), dt.datetime(2020, 1, 2))]


def test_polarization_follows_the_volume_of_videos(spark):
    volume = spark.createDataFrame([(2020, 1, 10), (2020, 2, 20), (None, None, 7), (2019, 1, 99)], "year int, month int, video_count long")
    stances = [(2020, 1, "A", 1), (2020, 1, "Neutral", 3), (2020, 2, "A", 1), (2020, 2, "B", 1), (2020, 2, "Neutral", 2),
               (2020, 3, "Neutral", 5), (None, None, "A", 9)]
    schema = "year int, month int, stance string, comment_count long"
    months, r = trends.escalation_polarization(volume, spark.createDataFrame(stances, schema)).first()
    assert months == 3 and r == pytest.approx(1.0)  # (10, 1/4), (20, 2/4), (0, 0)
    assert tuple(trends.escalation_polarization(volume, spark.createDataFrame(stances[:2], schema)).first()) == (1, None)
    assert tuple(trends.escalation_polarization(volume, spark.createDataFrame([], schema)).first()) == (0, None)
