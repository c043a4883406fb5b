"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike as far as they share subsequences of three characters;
every character that a subsequence skips or spans makes it count less.  So an insult
with inserted, dropped or replaced characters stays near the plain one.  The
kernel is approximated by its values at landmark words (Nyström), on which a
linear machine is trained.  A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import functools
import json
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipscope.llm.bpe import per_worker
from clipscope.shipping import ship_package
from clipscope.llm.words import text_slices

#: At most so many labelled texts are used for training, picked by a hash of their id.
TRAINING_TEXTS = 4_000
LANDMARKS = 512
ROUNDS = 2
_SPAN = 5
_WEIGHT = [0.7**n for n in range(_SPAN + 1)]
#: By how many characters are left: offsets of the second and third character, and the weight.
_SHAPES = [[(j, k, _WEIGHT[k]) for k in range(2, n) for j in range(1, k)] for n in range(_SPAN + 1)]
_PLAIN = re.compile(r"[\W_]+")
_LONGEST = 24
_AT_ONCE = 1 << 14
#: Distinct chunks whose values one Python worker keeps; beyond that it forgets.
_KEPT_WORDS = 250_000


def plain_word(chunk: str) -> str:
    """A chunk without white space, in lower case, with letters and digits only."""
    return chunk if chunk.isalnum() and chunk.islower() else _PLAIN.sub("", chunk.lower())


def text_words(text: str) -> set[str]:
    """Distinct chunks of a text; letters set apart by spaces (``b a d``) also count as one word."""
    chunks = text.split()
    found = set(chunks)
    if min(map(len, found), default=2) == 1:
        run: list[str] = []
        for c in [*chunks, "  "]:
            if len(c) == 1:
                run.append(c)
            else:
                if len(run) > 2:
                    found.add("".join(run))
                run = []
    return found


def _parts(word: str) -> list[str]:
    """A word between start and end marks; a very long one in overlapping parts."""
    word = f"^{word}$"
    return [word[i: i + _LONGEST] for i in range(0, max(1, len(word) - _LONGEST // 2), _LONGEST // 2)]


def subsequences(part: str) -> dict[str, float]:
    """Its subsequences of three characters that span at most five, each weighing less the longer it spans.

    The dot product of two words' weights is the string kernel.
    """
    found: dict[str, float] = {}
    n = len(part)
    for i in range(n - 2):
        end = min(n, i + _SPAN)
        for j in range(i + 1, end - 1):
            pair = part[i] + part[j]
            for k in range(j + 1, end):
                key = pair + part[k]
                found[key] = found.get(key, 0.0) + _WEIGHT[k - i]
    return found


def _length(weights: dict[str, float]) -> float:
    return math.sqrt(sum(w * w for w in weights.values())) or 1.0


@functools.lru_cache(1 << 16)
def _pattern_length(pattern: bytes) -> float:
    return _length(subsequences(pattern.decode("latin-1")))


def _part_length(part: str) -> float:
    """A part's length, which depends only on where its characters repeat."""
    return _pattern_length(bytes(map(part.index, part)))


class Landmarks:
    """Normalized kernel values between words and the landmark words."""

    def __init__(self, parts: list[str]):
        self.parts, self._rows = parts, {}
        for i, p in enumerate(parts):
            weights = subsequences(p)
            size = _length(weights)
            for key, w in weights.items():
                self._rows.setdefault(key, np.zeros(len(parts)))[i] = w / size

    def values(self, parts: list[str]) -> np.ndarray:
        out = np.zeros((len(parts), len(self.parts)))
        for i, p in enumerate(parts):
            weights = subsequences(p)
            for key, w in weights.items():
                if (row := self._rows.get(key)) is not None:
                    out[i] += w * row
            out[i] /= _length(weights)
        return out

    def combined(self, weights: np.ndarray) -> dict[str, float]:
        """One number per subsequence that gives the weighted sum of kernel values at all landmarks."""
        return {key: float(row @ weights) for key, row in self._rows.items()}


class WordScorer:
    """The trained machine: a text's score from the value of its most toxic word."""

    def __init__(self, terms: dict[str, float], bias: float, slope: float = 1.0, offset: float = 0.0):
        self.terms, self.bias, self.slope, self.offset = terms, bias, slope, offset
        self._known: dict[str, float] = {}
        signs = sorted(set("".join(terms)))
        self._code = np.zeros(0x110000, np.int64)  # 0: a character that no term has
        self._code[[ord(c) for c in signs]] = np.arange(1, len(signs) + 1)
        self._base = len(signs) + 1
        codes = self._code[np.array([[ord(c) for c in t] for t in terms], np.int64).reshape(-1, 3)]
        keys = codes @ np.array([self._base**2, self._base, 1])
        order = np.argsort(keys)
        self._keys, self._values = np.append(keys[order], self._base**3), np.append(np.array(list(terms.values()))[order], 0.0)

    def _totals(self, parts: list[str]) -> np.ndarray:
        """The weighted sum of the terms in every part, given longest first."""
        points = np.array(parts, f"U{_LONGEST}").view(np.uint32).reshape(len(parts), _LONGEST)
        codes = np.zeros((_LONGEST + _SPAN, len(parts)), np.int64)  # a row per place, so that neighbours lie side by side
        codes[:_LONGEST] = self._code[points.T]
        sizes = np.count_nonzero(points, axis=1)
        totals = np.zeros(len(parts))
        for i in range(int(sizes[0]) - 2):
            n = np.searchsorted(-sizes, -i - 2)  # parts with two more characters after this one
            for j, k, w in _SHAPES[_SPAN]:
                key = (codes[i, :n] * self._base + codes[i + j, :n]) * self._base + codes[i + k, :n]
                at = np.searchsorted(self._keys, key)
                totals[:n] += w * np.where(self._keys[at] == key, self._values[at], 0.0)
        return totals

    def margins(self, words: list[str]) -> list[float]:
        """The machine's value for each plain word; the bias alone if nothing speaks for an insult."""
        best = [0.0] * len(words)
        owned = sorted(((p, i) for i, w in enumerate(words) if len(w) > 2 for p in _parts(w)), key=lambda x: -len(x[0]))
        for at in range(0, len(owned), _AT_ONCE):
            some = owned[at: at + _AT_ONCE]
            for (part, i), total in zip(some, self._totals([p for p, _ in some]).tolist(), strict=True):
                if total > 0:  # else the word is no insult, however long
                    best[i] = max(best[i], total / _part_length(part))
        return [b + self.bias for b in best]

    def score(self, texts: list[str | None]) -> list[float]:
        """The probability that a text is toxic."""
        words = [text_words(t) if t else set() for t in texts]
        new = set().union(*words).difference(self._known)
        if len(self._known) + len(new) > _KEPT_WORDS:
            self._known, new = {}, set().union(*words)
        plain = {c: plain_word(c) for c in new}  # chunks that differ only in case and punctuation are one word
        fresh = list(set(plain.values()).difference(self._known))
        self._known.update(zip(fresh, self.margins(fresh), strict=True))
        self._known.update((c, self._known[w]) for c, w in plain.items() if c != w)
        return [self.probability(max(map(self._known.__getitem__, w), default=self.bias)) for w in words]

    def probability(self, margin: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * max(-3.0, min(3.0, margin)) + self.offset)))


def train(texts: list[str], toxic: list[int]) -> WordScorer:
    """Fit landmarks, machine and calibration on labelled texts.

    Words found much more often in toxic texts than in clean ones are the
    examples of one side, words of clean texts those of the other.  With no such
    word, or no labels at all, nothing speaks for an insult and every text scores near 0.
    """
    bags = [{w for c in text_words(t or "") if len(w := plain_word(c)) > 2} for t in texts]
    bad, good = Counter(), Counter()
    for words, label in zip(bags, toxic, strict=True):
        (bad if label else good).update(words)
    n_bad, n_good = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    odds = {w: math.log((n + 0.1) / n_bad) - math.log((good[w] + 0.1) / n_good) for w, n in bad.items()}
    telling = sorted((w for w, n in bad.items() if n >= 3 and odds[w] > 2.5), key=lambda w: (-bad[w] * odds[w], w))[:2000]
    if not telling or not good:
        return WordScorer({}, 0.0, 0.0, -10.0)
    clean = [w for w in sorted(good) if odds.get(w, -9.0) < 0.5]
    guide = [_parts(w)[0] for w in telling[: LANDMARKS // 2]]
    scorer = WordScorer(Landmarks(guide).combined(np.full(len(guide), 1.0 / len(guide))), 0.0)
    rivals: dict[str, None] = dict.fromkeys(sorted(clean, key=lambda w: (-good[w], w))[:1000])
    for _ in range(ROUNDS):  # each round adds the clean words that the last machine takes for insults most
        value = dict(zip(clean, scorer.margins(clean), strict=True))
        closest = sorted(clean, key=lambda w: (-value[w], w))[:2000]
        rivals |= dict.fromkeys(closest)
        guide += [_parts(w)[0] for w in closest[: 2 * LANDMARKS: 4 * ROUNDS]]
        scorer = _fit_machine(list(dict.fromkeys(guide)), telling, list(rivals), bad, good)
    _calibrate(scorer, bags, toxic)
    return scorer


def _fit_machine(landmarks: list[str], insults: list[str], rivals: list[str],
                 bad: Counter[str], good: Counter[str]) -> WordScorer:
    marks = Landmarks(landmarks)
    x = marks.values([_parts(w)[0] for w in insults + rivals])
    y = np.array([1.0] * len(insults) + [-1.0] * len(rivals))
    cost = np.array([10.0 * math.sqrt(bad[w]) for w in insults] + [30.0 * (1 + math.log(good[w])) for w in rivals])
    values, vectors = np.linalg.eigh(marks.values(landmarks))
    keep = values > 1e-3
    root = vectors[:, keep] / np.sqrt(values[keep])  # Nyström map: kernel values -> coordinates
    weights, bias = _linear_machine(x @ root, y, cost)
    return WordScorer(marks.combined(root @ weights), bias)


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.ones(x.shape[1])
    ridge[-1] = 1e-3

    def loss(w: np.ndarray) -> float:
        return ridge @ (w * w) + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2

    w = np.zeros(x.shape[1])
    for _ in range(60):
        inside = y * (x @ w) < 1
        xs, cs = x[inside], cost[inside]
        step = np.linalg.solve(np.diag(ridge) + (xs * cs[:, None]).T @ xs, xs.T @ (cs * y[inside])) - w
        size, now = 1.0, loss(w)
        while size > 1e-6 and loss(w + size * step) >= now:
            size /= 2
        if size <= 1e-6:
            break
        w = w + size * step
    return w[:-1], float(w[-1])


def _calibrate(scorer: WordScorer, bags: list[set[str]], toxic: list[int]) -> None:
    """Logistic regression of the label on each text's highest word value."""
    words = sorted(set().union(*bags))
    value = dict(zip(words, scorer.margins(words), strict=True))
    top = np.clip([max(map(value.__getitem__, b), default=scorer.bias) for b in bags], -3, 3)
    x = np.column_stack([top, np.ones(len(top))])
    y, w = np.array(toxic, float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    scorer.slope, scorer.offset = float(max(0.0, w[0])), float(w[1])


def fit(labels: DataFrame, docs: DataFrame, most: int = TRAINING_TEXTS) -> WordScorer:
    """Train on at most ``most`` labelled texts: ``doc_id`` and ``toxic`` (0 or 1) of ``labels``, ``text`` of ``docs``.

    Rows without a label are left out; null texts count as empty.
    """
    picked = (labels.where("toxic is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    rows = docs.join(F.broadcast(picked.select("doc_id", "toxic")), "doc_id").select("doc_id", "text", "toxic")
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic", "text").limit(most).collect()
    return train([r["text"] or "" for r in sample], [int(r["toxic"] > 0) for r in sample])


def _read_scorer(model: str) -> WordScorer:
    return WordScorer(*json.loads(model))


def toxicity_score(text: str | Column, scorer: WordScorer) -> Column:
    """The score of every whole text, 0 to 1; null and empty texts get that of a text without insults."""
    ship_package()
    model = json.dumps([scorer.terms, scorer.bias, scorer.slope, scorer.offset])

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = per_worker(_read_scorer, model)
        for texts in batches:
            yield pa.array([s for a, b in text_slices(texts) for s in own.score(texts[a:b].to_pylist())], pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)
