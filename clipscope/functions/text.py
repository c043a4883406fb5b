"""Text cleaning and tokens.

Cleaning lower-cases with the full Unicode mapping, then deletes every
character that is not an ASCII letter or one of the six ASCII whitespace
characters.  Characters are deleted, not replaced: ``more-lanes`` becomes
``morelanes`` and ``Café`` becomes ``caf``.  Tokens are the maximal runs of
letters of the cleaned text, so empty tokens never occur and NULL text has no
tokens.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters that cleaning keeps: space, tab, newline,
# vertical tab, form feed, carriage return.
_NOT_KEPT = "[^a-z \\t\\n\\x0B\\f\\r]"


def clean_text(text: Column) -> Column:
    """Lower-case, then delete everything but a-z and ASCII whitespace; NULL stays NULL."""
    return F.regexp_replace(F.lower(text), _NOT_KEPT, "")


def tokenize(clean: Column) -> Column:
    """Split cleaned text at whitespace, dropping empty pieces; NULL gives []."""
    return F.coalesce(
        F.regexp_extract_all(clean, F.lit("[a-z]+"), 0), F.array().cast("array<string>")
    )


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(words: Column, stop_words=None) -> Column:
    """Drop stop words, keeping order and repeats."""
    stop = list(english_stop_words() if stop_words is None else stop_words)
    return F.filter(words, lambda w: ~w.isin(stop))
