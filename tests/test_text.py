from pyspark.sql import functions as F

from clipscope.functions import text as tx


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_clean_deletes_rather_than_replaces(spark):
    cases = {
        "Café": "caf",
        "more-lanes": "morelanes",
        "a b": "ab",
        "a\u000bb": "a\u000bb",
        "Free Palestine!": "free palestine",
        "I.D.F.": "idf",
        "привет мир": " ",
        "tab\there  two": "tab\there  two",
        "": "",
    }
    for raw, want in cases.items():
        assert _one(spark, tx.clean_text, raw) == want, raw
    assert _one(spark, tx.clean_text, None) is None


def test_clean_is_idempotent_and_case_free(spark):
    df = spark.createDataFrame([("ÀbC dEf-GH 12 ÿ",), ("MiXeD\r\nCase",)], "t string")
    once = df.select(tx.clean_text(F.col("t")).alias("c"))
    twice = once.select(tx.clean_text(F.col("c")).alias("c"))
    assert once.collect() == twice.collect()
    upper = df.select(tx.clean_text(F.upper(F.col("t"))).alias("c"))
    assert sorted(r["c"] for r in upper.collect()) == sorted(r["c"] for r in once.collect())
    for r in once.collect():
        assert set(r["c"]) <= set("abcdefghijklmnopqrstuvwxyz \t\n\x0b\f\r")


def test_tokens_drop_empty_pieces(spark):
    def toks(v):
        return _one(spark, lambda c: tx.tokenize(tx.clean_text(c)), v)

    assert toks("  a  b ") == ["a", "b"]
    assert toks("") == []
    assert toks("   ") == []
    assert toks(None) == []
    assert toks("one\ttwo\nthree") == ["one", "two", "three"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("dont the i im not bridge the bridge",)], "t string")
    out = df.select(tx.remove_stop_words(tx.tokenize(tx.clean_text(F.col("t")))).alias("w")).first()["w"]
    assert out == ["dont", "im", "bridge", "bridge"]
    assert len(tx.english_stop_words()) == 181


def test_stated_stop_words_equal_sparks(spark):
    from clipscope.functions.sql_fragments import ENGLISH_STOP_WORDS

    assert tuple(tx.english_stop_words()) == ENGLISH_STOP_WORDS
