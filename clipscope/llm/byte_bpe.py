"""Byte-level byte-pair encoding and decoding with Spark's own functions.

Reads a rank file (one token per line: its bytes in base64, then its rank, which
is its id).  A text is cut into words by the vocabulary's split pattern.  Each
word starts as an array of bytes; a fold over that array merges the neighbours
of the lowest rank until no two neighbours are a token.  Ranks are looked up in a
literal map in the plan.  Distinct frequent words are folded once and their ids
kept in a second literal map, so that only rare words are folded where they stand.

Inside the fold every token is one character, in the order of the ranks.  So
the lowest rank is the least character, and one ``replace`` merges a pair
wherever it occurs in the word, from left to right.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipscope.functions.lookup import LiteralMap

#: White space as Unicode defines it; Java's ``\s`` knows only a part.
_WHITE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Contractions, letters, digits or signs with one space before them, and white space without the space
#: that goes with the next word.  Letters that the JVM's Unicode version does not know yet count as signs.
SPLIT_PATTERN = (r"'(?:[stmd]|re|ve|ll)| ?+(?:\p{L}++|\p{N}++|[^" + _WHITE + r"\p{L}\p{N}]++)"
                 rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: Distinct words whose ids travel with the plan: the most frequent of all documents.
#: The number does not change the result, since every other word is encoded where it stands.
KEPT_WORDS = 200_000

_FIRST = 0x10000  # the character of rank 0
_REST = 1 << 30
_BYTES = "".join(map(chr, range(256)))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes this one when its bytes are encoded."""
    parts = [token[i: i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank >= ranks[token]:
            raise ValueError(f"{token!r} cannot be made by merges of lower ranks")
        parts[i: i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


class ByteBpe:
    """Columns of ids and bytes for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token.decode("latin-1")
        sign = {token: chr(_FIRST + rank) for token, rank in ranks.items()}
        self._signs_of_bytes = "".join(sign[bytes([b])] for b in range(256))
        merges = {}
        for token in ranks:
            if len(token) > 1:
                pair = "".join(sign[half] for half in merge_halves(token, ranks))
                merges[pair] = sign[token] + pair
        self._merges = LiteralMap(merges, "string")

    def word_ids(self, word: Column) -> Column:
        """The ids of one word: a fold over its bytes."""
        def next_merge(signs: Column) -> Column:  # the new token's character, then the two it replaces
            return _once(F.split(signs, ""), lambda s: F.array_min(
                F.zip_with(s, F.slice(s, 2, _REST), lambda a, b: _once(F.concat(a, b), self._merges.get))))

        def step(state: Column, _: Column) -> Column:
            merged = F.replace(state.signs, F.substring(state.merge, 2, 2), F.substring(state.merge, 1, 1))
            return F.when(state.merge.isNull(), state).otherwise(
                _once(merged, lambda s: F.struct(s.alias("signs"), next_merge(s).alias("merge"))))

        signs = F.translate(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), _BYTES, self._signs_of_bytes)
        start = _once(signs, lambda s: F.struct(s.alias("signs"), next_merge(s).alias("merge")))
        merged = F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, step).signs
        return F.transform(F.split(merged, ""), lambda s: F.ascii(s) - _FIRST)

    def frequent_words(self, docs: DataFrame, text: str, most: int = KEPT_WORDS) -> LiteralMap:
        """The ids of the ``most`` most frequent words."""
        words = docs.select(F.explode(split_words(text)).alias("word"))
        often = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(most)
        # dealt out anew, since the limit leaves one partition
        folded = often.select("word").repartition("word").select("word", self.word_ids(F.col("word")).alias("ids"))
        return LiteralMap({r.word: r.ids for r in folded.toLocalIterator()}, "array<int>")

    def encode(self, text: str | Column, known: LiteralMap) -> Column:
        """The ids of a text; none for a null or empty one."""
        ids = F.flatten(F.transform(split_words(text), lambda w: F.coalesce(known.get(w), self.word_ids(w))))
        return F.coalesce(ids, F.array().cast("array<int>"))

    def decode(self, ids: str | Column) -> Column:
        """The bytes of an id list, its tokens' bytes one after another."""
        tokens = F.from_json(F.lit(json.dumps(self._tokens)), "array<string>")
        return F.encode(F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), ""), "ISO-8859-1")


def split_words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0))


def encode_and_decode_bytes(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_bytes`` for every whole text, special tokens being plain text.

    Columns of these names in ``docs`` are replaced; null and empty texts have no
    ids and no bytes.  Rows stay where they are: there is no shuffle of documents.
    """
    coder = ByteBpe(read_ranks(path))
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("token_ids", "decoded_bytes")])
    coded = kept.withColumn("token_ids", coder.encode(text, coder.frequent_words(docs, text)))
    return coded.withColumn("decoded_bytes", coder.decode("token_ids"))


def byte_token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: token count, and SHA-256 of the ids and of the decoded bytes."""
    coded = encode_and_decode_bytes(docs.select("doc_id", "text"), path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )
