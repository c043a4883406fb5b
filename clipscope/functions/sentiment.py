"""Lexicon sentiment scores in [-1, 1].

Rule, over the tokens of the cleaned text (stop words kept):

1. A token found in the polarity lexicon is a hit with value ``p``.
2. If the token just before it is an intensifier with factor ``f``,
   ``p`` becomes ``p * f`` clamped to [-1, 1].
3. If the token just before the hit, or just before that intensifier, is a
   negator, ``p`` is multiplied by -0.5.
4. The score is the mean of the hits, or 0.0 with no hits or NULL text.

The lexicons are compiled into hashed map literals and evaluated with Spark's
higher-order array functions, so scoring runs in the JVM with no join and no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipscope.functions.lookup import LiteralMap
from clipscope.sources.tables import SentimentLexicon

# A small general-purpose English lexicon for callers without their own.
DEFAULT_LEXICON = SentimentLexicon(
    polarity={
        "good": 0.6, "great": 0.8, "excellent": 1.0, "love": 0.5, "nice": 0.4,
        "happy": 0.7, "helpful": 0.3, "fair": 0.2, "beautiful": 0.75, "brilliant": 0.9,
        "bad": -0.6, "awful": -1.0, "terrible": -0.9, "hate": -0.8, "sad": -0.5,
        "ugly": -0.6, "useless": -0.7, "waste": -0.5, "wrong": -0.4, "boring": -0.3,
    },
    intensifiers={"very": 1.3, "really": 1.2, "extremely": 1.5, "totally": 1.4, "super": 1.25},
    negators=("cant", "dont", "isnt", "never", "no", "not", "without"),
)


def sentiment_score(words: Column, lexicon: SentimentLexicon) -> Column:
    """Mean adjusted polarity of the lexicon hits among ``words``; 0.0 without hits.

    The lexicon compiles into the expression.  A token is looked up by its hash, so
    the time hardly depends on the number of lexicon words.

    ``words`` should be a column reference (not an inline expression): it is
    read once per token for the two preceding tokens.  The mean is folded in
    one ``aggregate`` pass over the tokens.
    """
    if not lexicon.polarity:
        raise ValueError("the polarity lexicon is empty")
    pol = LiteralMap(lexicon.polarity, "double")
    ints = LiteralMap(lexicon.intensifiers, "double") if lexicon.intensifiers else None
    negs = list(lexicon.negators)

    def is_negator(tok: Column) -> Column:
        if not negs:
            return F.lit(False)
        return F.coalesce(tok.isin(negs), F.lit(False))

    def token_facts(tok: Column, i: Column) -> Column:
        # Only lexicon hits need their neighbours looked at.
        prev = F.get(words, i - 1)
        if ints is None:
            f = F.lit(None).cast("double")
            neg2 = F.lit(False)
        else:
            f = ints.get(prev)
            neg2 = is_negator(F.get(words, i - 2))
        p = pol.get(tok)
        return F.when(p.isNotNull(), F.struct(p.alias("p"), f.alias("f"), is_negator(prev).alias("n1"), neg2.alias("n2")))

    def value(t: Column) -> Column:
        p, f = t["p"], t["f"]
        p1 = F.when(f.isNull(), p).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), p * f)))
        negated = t["n1"] | (f.isNotNull() & t["n2"])
        return F.when(negated, p1 * F.lit(-0.5)).otherwise(p1)

    facts = F.filter(F.transform(words, token_facts), lambda t: t.isNotNull())
    start = F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n"))
    folded = F.aggregate(
        facts, start,
        lambda acc, t: F.struct((acc["s"] + value(t)).alias("s"), (acc["n"] + 1).alias("n")),
        lambda acc: F.when(acc["n"] == 0, F.lit(0.0)).otherwise(acc["s"] / acc["n"]),
    )
    return F.coalesce(folded, F.lit(0.0))
