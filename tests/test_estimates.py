"""Approximate queries against brute-force answers on real tables, within their stated bounds."""

import os
from collections import Counter, defaultdict

import pytest

from clipscope.functions.dates import calendar_date
from clipscope.plans import batch
from clipscope.sources.tables import read_table


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_commenters_within_ten_percent(spark, folder):
    rows = read_table(spark, folder, "video_comments").select("video_id", "author").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r["video_id"]]
        if r["author"] is not None:
            exact[r["video_id"]].add(r["author"])
    est = {r["video_id"]: r["distinct_authors"] for r in batch.approx_distinct_commenters(spark, folder).collect()}
    assert set(est) == set(exact)
    for vid, authors in exact.items():
        assert abs(est[vid] - len(authors)) <= 0.1 * len(authors)


def test_monthly_distinct_commenters_within_ten_percent(spark, folder):
    from pyspark.sql import functions as F

    c = read_table(spark, folder, "video_comments")
    d = calendar_date(F.col("published_at"))
    exact = defaultdict(set)
    for r in c.select(F.year(d).alias("y"), F.month(d).alias("m"), "author").collect():
        exact[(r["y"], r["m"])]
        if r["author"] is not None:
            exact[(r["y"], r["m"])].add(r["author"])
    est = {(r["year"], r["month"]): r["distinct_authors"]
           for r in batch.approx_monthly_distinct_commenters(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, authors in exact.items():
        assert abs(est[k] - len(authors)) <= 0.1 * len(authors)


def test_quartile_ranks_within_one_percent(spark, folder):
    videos = read_table(spark, folder, "videos").collect()
    for r in batch.approx_engagement_quartiles(spark, folder).collect():
        values = sorted(v[r["metric"]] for v in videos if v[r["metric"]] is not None)
        n = len(values)
        for q, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert got in values
            lo, hi = values.index(got), n - 1 - values[::-1].index(got)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_term_estimates_are_one_sided_and_bounded(spark, folder):
    docs = batch._docs(spark, folder, cols=()).collect()
    total = Counter(t for r in docs for t in r["filtered_words"])
    tokens = sum(total.values())
    est = {r["term"]: r["estimated_count"] for r in batch.approx_term_frequencies(spark, folder).collect()}
    vocab = {r["term"]: r["total_count"] for r in batch.vocabulary(spark, folder).collect()}
    assert set(est) == set(vocab)
    for term, n in vocab.items():
        assert n == total[term]
        assert n <= est[term] <= n + 0.001 * tokens


def test_sample_is_a_one_percent_bernoulli_sample(spark, data_root):
    import math

    folder = os.path.join(data_root, "sf0.1")
    exact = {r["stance"]: r["comment_count"] for r in batch.stance_distribution(spark, folder).collect()}
    n = sum(exact.values())
    got = batch.sampled_stance_distribution(spark, folder).collect()
    sampled = sum(r["sampled_rows"] for r in got)
    assert abs(sampled - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    for r in got:
        assert r["estimated_count"] == pytest.approx(r["sampled_rows"] / 0.01)
        assert abs(r["estimated_count"] - exact[r["stance"]]) <= 4 * math.sqrt(99 * exact[r["stance"]])
