"""Laws that hold for any input, checked on generated comments."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipscope.functions import text as tx
from clipscope.functions.sentiment import sentiment_score
from clipscope.operators import annotate as an
from clipscope.operators import trends as tr
from clipscope.schemas import COMMENT_SCHEMA
from clipscope.sources.tables import SentimentLexicon, StanceLexicon

WORDS = ["good", "very", "not", "bad", "tunnel", "bore", "span", "Bridge-now", "toll", "free", "Café", "ок", "😂"]
TEXT = st.one_of(
    st.none(),
    st.lists(st.one_of(st.sampled_from(WORDS), st.text(alphabet=string.printable + "é \u000b", max_size=6)),
             max_size=12).map(" ".join),
)
STAMP = st.one_of(st.none(), st.sampled_from(["2020-01-05T10:00:00Z", "2020-02-29T23:59:59.5Z", "2021-12-01 00:00",
                                              "junk", ""]))
ROWS = st.lists(st.tuples(st.sampled_from(["v1", "v2", "v3"]), st.sampled_from(["c1", "c2", "c3", "c4"]),
                          st.sampled_from(["@a", "@b", None]), TEXT, st.integers(0, 5), STAMP), max_size=40)

STANCE = StanceLexicon({"A": ("tunnel", "bore"), "B": ("span", "bridgenow", "toll free")})
SENTIMENT = SentimentLexicon({"good": 0.6, "bad": -0.6}, {"very": 1.3}, ("not",))
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(ROWS)
def test_cleaning_and_token_laws(spark, rows):
    df = spark.createDataFrame(rows, COMMENT_SCHEMA)
    out = an.annotate_comments(df, STANCE, SENTIMENT).withColumn(
        "again", tx.clean_text(F.col("clean_text"))
    ).withColumn("upper", tx.clean_text(F.upper(F.col("text")))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["again"] == r["clean_text"]
        if r["text"] is not None:
            assert set(r["clean_text"]) <= set(string.ascii_lowercase + " \t\n\x0b\f\r")
        assert all(w and set(w) <= set(string.ascii_lowercase) for w in r["words"])
        it = iter(r["words"])
        assert all(any(w == x for x in it) for w in r["filtered_words"])
        assert -1.0 <= r["sentiment_score"] <= 1.0
        assert r["stance"] in ("A", "B", "Neutral")


@FAST
@given(ROWS)
def test_pivot_cells_sum_to_comment_count(spark, rows):
    df = an.with_stance(spark.createDataFrame(rows, COMMENT_SCHEMA), STANCE)
    pivot = tr.monthly_stance_pivot(df, STANCE.labels).collect()
    assert sum(r["A"] + r["B"] + r["Neutral"] for r in pivot) == len(rows)


@FAST
@given(st.lists(TEXT, max_size=30))
def test_scores_are_bounded(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("w", tx.tokenize(tx.clean_text(F.col("t"))))
    for r in df.select(sentiment_score(F.col("w"), SENTIMENT).alias("s")).collect():
        assert -1.0 <= r["s"] <= 1.0
