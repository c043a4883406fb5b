"""Keyword stance labels.

A label's score is the number of its distinct phrases that occur as a
substring of the cleaned text.  The label with the strictly highest score
wins; a shared highest score (0 to 0 included) gives ``Neutral``.  This
detects keywords, not opinions: negation and context are ignored, and a
phrase matches inside longer words (``bore`` matches ``bored``).

The lexicon is compiled into the expression, so labelling needs no join, shuffle
or Python worker.  A large lexicon is compiled into an index of short character
sequences: those of the text pick the few phrases worth searching for.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipscope.functions.lookup import LiteralMap
from clipscope.sources.tables import StanceLexicon

NEUTRAL = "Neutral"

# A preset for a news-topic debate, usable in place of a lexicon table: the
# first list is "Pro-Palestine", the second "Pro-Israel".
NEWS_TOPIC_PRESET = StanceLexicon({
    "Pro-Palestine": (
        "free palestine", "gaza", "genocide", "occupation", "apartheid", "save palestine",
    ),
    "Pro-Israel": (
        "stand with israel", "hamas is isis", "idf", "right to defend", "zionist",
    ),
})

# Above this many phrases in a lexicon, matching uses the index instead of one expression
# per phrase, which keeps generated code small.
_INLINE_PHRASES = 64
_GRAM = 4


def _grams(phrase: str) -> list[str]:
    """Its sequences of four characters; a shorter phrase is its own."""
    return [phrase[i: i + _GRAM] for i in range(max(1, len(phrase) - _GRAM + 1))]


def _found_pairs(clean: Column, pairs: list[tuple[str, str]]) -> Column:
    """The ``(label, phrase)`` pairs whose phrase occurs in ``clean``, as structs with their place ``at`` in the list.

    Every phrase is filed under the one of its sequences that the fewest phrases
    have, so a text's sequences lead to few phrases that it does not hold.
    """
    shared = Counter(g for _, phrase in pairs for g in set(_grams(phrase)))
    index: dict[str, list[dict]] = {}
    for at, (label, phrase) in enumerate(pairs):
        rarest = min(_grams(phrase), key=lambda g: (shared[g], g))
        index.setdefault(rarest, []).append({"at": at, "label": label, "phrase": phrase})
    filed = LiteralMap(index, "array<struct<at:int,label:string,phrase:string>>")

    def sequences(size: int) -> Column:
        last = F.greatest(F.lit(1), F.length(clean) - size + 1)
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(clean, i, F.lit(size)))

    met = F.array_distinct(F.concat(*[sequences(size) for size in sorted({len(g) for g in index})]))
    candidates = F.flatten(F.filter(F.transform(met, filed.get), lambda c: c.isNotNull()))
    found = F.filter(candidates, lambda c: F.instr(clean, c["phrase"]) > 0)
    return F.coalesce(found, F.array().cast("array<struct<at:int,label:string,phrase:string>>"))


def phrase_score(clean: Column, phrases) -> Column:
    """How many of ``phrases`` occur in ``clean`` (each counted once)."""
    phrases = list(dict.fromkeys(phrases))
    if not phrases:
        return F.lit(0)
    total = None
    for p in phrases:
        hit = F.when(F.instr(clean, F.lit(p)) > 0, 1).otherwise(0)
        total = hit if total is None else total + hit
    return total


def label_from_scores(scores: dict[str, Column]) -> Column:
    """The label with the strictly highest positive score, else NULL.

    ``scores`` maps each label to its score; pass column references when the
    scores are materialized, so each is computed once.
    """
    labels = sorted(scores)
    if len(labels) == 1:
        (label,) = labels
        return F.when(scores[label] > 0, F.lit(label))
    best = F.greatest(*[scores[label] for label in labels])
    n_best = None
    for label in labels:
        hit = F.when(scores[label] == best, 1).otherwise(0)
        n_best = hit if n_best is None else n_best + hit
    pick = F.coalesce(*[F.when(scores[label] == best, F.lit(label)) for label in labels])
    return F.when((best > 0) & (n_best == 1), pick)


def stance_from_scores(clean: Column, scores: dict[str, Column]) -> Column:
    if not scores:
        return F.lit(NEUTRAL)
    return F.when(clean.isNull() | (clean == ""), F.lit(NEUTRAL)).otherwise(
        F.coalesce(label_from_scores(scores), F.lit(NEUTRAL))
    )


def is_large(lexicon: StanceLexicon) -> bool:
    """Whether the lexicon is searched by its index rather than phrase by phrase."""
    return len(lexicon.pairs()) > _INLINE_PHRASES


def found_labels(clean: Column, lexicon: StanceLexicon) -> Column:
    """The label of every phrase of a large lexicon that occurs in ``clean``; its array gives all scores at once."""
    return F.transform(_found_pairs(clean, lexicon.pairs()), lambda m: m["label"])


def scores_of_found(found: Column, lexicon: StanceLexicon) -> dict[str, Column]:
    def score(label: str) -> Column:
        return F.size(F.filter(found, lambda x: x == label))

    return {label: score(label) for label in lexicon.labels}


def stance_label(clean: Column, lexicon: StanceLexicon) -> Column:
    """The winning label of ``clean`` text, or ``Neutral``, as one expression."""
    if not is_large(lexicon):
        return stance_from_scores(clean, {label: phrase_score(clean, lexicon.phrases[label]) for label in lexicon.labels})
    # arrays of one element hold what is used more than once
    scores = F.transform(F.array(found_labels(clean, lexicon)), lambda f: F.array(*scores_of_found(f, lexicon).values()))
    return F.get(F.transform(scores, lambda s: stance_from_scores(
        clean, {label: F.get(s, i) for i, label in enumerate(lexicon.labels)})), 0)


def matched_phrases(clean: Column, lexicon: StanceLexicon) -> Column:
    """Array of ``struct(label, phrase)`` for every lexicon phrase found in ``clean``, in lexicon order."""
    pairs = lexicon.pairs()
    if not is_large(lexicon):
        every = F.from_json(F.lit(json.dumps([{"label": label, "phrase": phrase} for label, phrase in pairs])),
                            "array<struct<label:string,phrase:string>>")
        return F.filter(every, lambda m: F.coalesce(F.instr(clean, m["phrase"]) > 0, F.lit(False)))
    return F.transform(F.array_sort(_found_pairs(clean, pairs)), lambda m: F.struct(m["label"], m["phrase"]))
