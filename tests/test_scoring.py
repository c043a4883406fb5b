import pytest
from pyspark.sql import functions as F

from clipscope.functions import text as tx
from clipscope.functions.sentiment import sentiment_score
from clipscope.functions.stance import NEWS_TOPIC_PRESET, matched_phrases, stance_label
from clipscope.sources.tables import SentimentLexicon, StanceLexicon

LEX = SentimentLexicon(
    polarity={"good": 0.6, "great": 0.8, "excellent": 1.0, "bad": -0.6, "awful": -1.0},
    intensifiers={"very": 1.3},
    negators=("no", "not", "never", "dont"),
)


def _labels(spark, texts, lexicon):
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("c", tx.clean_text(F.col("t")))
    return [r["s"] for r in df.select(stance_label(F.col("c"), lexicon).alias("s")).collect()]


def test_stance_rule_cases(spark):
    # Made-up comment texts for the test.
    cases = [
        ("Free Palestine!", "Pro-Palestine"),
        ("Free-Palestine", "Neutral"),
        ("I.D.F.", "Pro-Israel"),
        ("great midfielder", "Pro-Israel"),
        ("gaza gaza gaza idf", "Neutral"),
        ("I do not stand with Israel", "Pro-Israel"),
        (None, "Neutral"),
        ("", "Neutral"),
        ("только кириллица", "Neutral"),
    ]
    got = _labels(spark, [c[0] for c in cases], NEWS_TOPIC_PRESET)
    assert got == [c[1] for c in cases]


def test_stance_counts_distinct_phrases_and_ties(spark):
    lex = StanceLexicon({"A": ("bore", "dig it"), "B": ("span", "bridge now", "toll free")})
    texts = ["bored bored", "span span span bore", "SPAN, toll-free... bridge now!", "dig it and span", "nothing"]
    assert _labels(spark, texts, lex) == ["A", "Neutral", "B", "Neutral", "Neutral"]


def _scores(spark, texts, lexicon=LEX):
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn(
        "w", tx.tokenize(tx.clean_text(F.col("t")))
    )
    return [r["s"] for r in df.select(sentiment_score(F.col("w"), lexicon).alias("s")).collect()]


def test_sentiment_rule(spark):
    got = _scores(spark, ["good", "very good", "not good", "not very excellent", "awful, bad", "no words here",
                          "", None, "good good bad", "very", "not"])
    want = [0.6, 0.78, -0.3, -0.5, -0.8, 0.0, 0.0, 0.0, 0.2, 0.0, 0.0]
    assert got == pytest.approx(want)


def test_sentiment_scores_are_bounded(spark):
    texts = ["very very excellent", "not very awful", "dont very great great", "excellent " * 50]
    for s in _scores(spark, texts):
        assert -1.0 <= s <= 1.0


def test_empty_polarity_lexicon_is_an_error():
    with pytest.raises(ValueError):
        sentiment_score(F.col("w"), SentimentLexicon(polarity={}))


def plain_score(words, lexicon):
    """The scoring rule, word by word."""
    hits = []
    for i, word in enumerate(words):
        if word in lexicon.polarity:
            value, before = lexicon.polarity[word], words[max(0, i - 2): i][::-1]
            negated = before[:1] and before[0] in lexicon.negators
            if before and before[0] in lexicon.intensifiers:
                value = max(-1.0, min(1.0, value * lexicon.intensifiers[before[0]]))
                negated = negated or before[1:] and before[1] in lexicon.negators
            hits.append(value * -0.5 if negated else value)
    return sum(hits) / len(hits) if hits else 0.0


def test_scores_equal_the_rule_applied_word_by_word(spark):
    import random

    rng = random.Random(5)
    vocab = ["good", "great", "excellent", "bad", "awful", "very", "not", "no", "dont", "bridge", "tunnel", "x"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(400)] + ["", None]
    assert _scores(spark, texts) == pytest.approx([plain_score((t or "").split(), LEX) for t in texts], abs=1e-12)


def test_large_lexicons_give_the_same_scores(spark):
    def word(i):
        return "filler" + "".join(chr(97 + (i // 26 ** k) % 26) for k in range(2))

    big = SentimentLexicon(
        polarity={**LEX.polarity, **{word(i): 0.1 for i in range(400)}},
        intensifiers=LEX.intensifiers,
        negators=LEX.negators,
    )
    got = _scores(spark, ["very good", "not very excellent", f"{word(7)} bad", ""], big)
    assert got == pytest.approx([0.78, -0.5, -0.25, 0.0])


def plain_matches(text, lexicon):
    return [(label, p) for label in lexicon.labels for p in lexicon.phrases[label] if text and p in text]


def plain_label(text, lexicon):
    counts = [sum(found == label for found, _ in plain_matches(text, lexicon)) for label in lexicon.labels]
    best = max(counts)
    return lexicon.labels[counts.index(best)] if best and counts.count(best) == 1 else "Neutral"


@pytest.mark.parametrize("filler", [0, 100, 3000])
def test_labels_and_matches_equal_a_search_for_every_phrase(spark, filler):
    """Small lexicons are searched phrase by phrase, larger ones by the index."""
    import random

    rng = random.Random(9)
    more = ["".join(rng.choice("abdeginoprst ") for _ in range(rng.randint(1, 7))).strip() or "q" for _ in range(filler)]
    lex = StanceLexicon({"A": tuple(dict.fromkeys(["bore", "dig it", "tunnel", *more[::2]])),
                         "B": tuple(dict.fromkeys(["span", "bridge now", "toll free", *more[1::2]])), "C": ("ferry", "bore")})
    vocab = ["bore", "bored", "dig", "it", "span", "spans", "bridge", "now", "toll", "free", "ferry", "x", "tunnel"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 10))) for _ in range(400)] + [None, "", "q", "ab", " "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", stance_label(F.col("t"), lex).alias("label"), matched_phrases(F.col("t"), lex).alias("found"))
    for r in out.collect():
        assert r.label == plain_label(texts[r.i], lex)
        assert [tuple(m) for m in r.found] == plain_matches(texts[r.i], lex)


def test_missing_lexicon_tables_count_as_empty(spark, scratch):
    from clipscope.plans import batch

    base = f"{scratch}/only_stance"
    spark.createDataFrame([("Pro-Tunnel", "tunnel")], "label string, phrase string").write.parquet(f"{base}/stance_phrases.parquet")
    spark.createDataFrame([("v", "c", "a", "Tunnel!", 0, "2020-01-01T00:00:00Z")],
                          "video_id string, comment_id string, author string, text string, like_count bigint, "
                          "published_at string").write.parquet(f"{base}/video_comments.parquet")
    assert [r["stance"] for r in batch.stance_label(spark, base).collect()] == ["Pro-Tunnel"]
    with pytest.raises(ValueError):
        batch.sentiment_score(spark, base)


@pytest.mark.parametrize("size", [10, 300, 25_000])
def test_labels_and_scores_do_not_depend_on_lexicon_size(spark, size):
    def word(i):
        return "filler" + "".join(chr(97 + (i // 26 ** k) % 26) for k in range(4))

    filler = tuple(word(i) for i in range(size))
    lex = StanceLexicon({"A": ("bore", "dig", *filler), "B": ("bore", "span")})  # one phrase under both labels
    texts = ["bore dig", "bore", "bore span", f"{word(3)} x", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("c", tx.clean_text(F.col("t"))).coalesce(1)
    out = df.select(stance_label(F.col("c"), lex).alias("a"), F.size(matched_phrases(F.col("c"), lex)).alias("n")).collect()
    assert [r["a"] for r in out] == ["A", "Neutral", "B", "A", "Neutral", "Neutral"]
    assert [r["n"] for r in out][:4] == [3, 2, 3, 1]
    big = SentimentLexicon({**LEX.polarity, **{w: 0.1 for w in filler}}, LEX.intensifiers, LEX.negators)
    assert _scores(spark, ["very good", f"{word(7)} bad"], big) == pytest.approx([0.78, -0.25])
