"""Byte-level encoding, token alignment and hard negatives against the libraries and brute force.

All texts and vectors here are made up for the tests.
"""

import collections
import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipscope.llm import byte_bpe, token_alignment
from clipscope.llm.hard_negatives import mine_hard_negatives, strassen
from clipscope.llm.token_files import LibraryIds

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
PAIR = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", " \t\n  x\n\n", "word", "It's they'll 'tis  We'LL", "Ünïcode ß İ Σ 12三４ 　\x85x\xa0y", "<|endoftext|> <s> </s>",
         "a" * 3000, "-" * 2001, "ha " * 3000, "日本語のテキスト、とても長い。", "emoji 👩‍👩‍👧 \U0001f600!", "a▁b", "\x00 \x1c|\x7f", "word", "word"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, decoded_bytes int")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_byte_level_ids_and_bytes_agree_with_the_library(spark):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rows = {r.doc_id: r for r in byte_bpe.encode_and_decode_bytes(table(spark, TEXTS), RANKS).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i].token_ids == library.encode_ordinary(text or ""), text
        assert bytes(rows[i].decoded_bytes) == (text or "").encode()
    digests = {r.doc_id: r for r in byte_bpe.byte_token_digests(table(spark, TEXTS[:6]), RANKS).collect()}
    ids = library.encode_ordinary(TEXTS[5])
    assert digests[5][1:] == (len(ids), sha(",".join(map(str, ids))), sha(TEXTS[5]))
    assert digests[0][1:] == (0, sha(""), sha(""))
    assert byte_bpe.byte_token_digests(table(spark, []), RANKS).count() == 0


def test_a_vocabulary_whose_tokens_cannot_be_merged_is_refused():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256}
    with pytest.raises(ValueError, match="lower ranks"):
        byte_bpe.ByteBpe(ranks)


def _tokens(text):
    """Both libraries' ids of a text, with the bytes of each token."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(PAIR[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PAIR[1])
    byte = {c: b for b, c in enumerate(token_alignment.byte_symbols())}
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    return ([(i, bytes(byte[c] for c in first.id_to_token(i))) for i in a],
            [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in b])


def _spans(tokens):
    ends = np.cumsum([len(raw) for _, raw in tokens])
    return [(i, int(e) - len(raw), int(e)) for (i, raw), e in zip(tokens, ends, strict=True)]


def _links_and_groups(text):
    if not text:
        return [], [], []
    a, b = _tokens(text)
    if {b"".join(raw for _, raw in side) for side in (a, b)} != {(" " + text).encode()}:
        return [], [], []
    a, b = _spans(a), _spans(b)
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    cuts = [0, *sorted({e for *_, e in a} & {f for *_, f in b})]
    groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
              for low, high in zip(cuts, cuts[1:], strict=False)]
    return [len(a), len(b)], links, groups


def test_linked_tokens_agree_with_a_comparison_of_all_pairs(spark, scratch):
    texts = [t if t is None or len(t) < 2500 else t[:600] for t in TEXTS] + ["the cat sat on the unbelievable mat", "the mat"]
    want = [_links_and_groups(t) for t in texts]
    held = collections.Counter(pair for _, links, _ in want for pair in set(links))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    rows = {r.doc_id: r for r in token_alignment.token_link_counts(table(spark, texts), *PAIR, scratch).collect()}
    shown = {r.doc_id: r.token_groups for r in token_alignment.align_tokens(table(spark, texts), *PAIR).collect()}
    for i, (counts, links, groups) in enumerate(want):
        assert shown[i] == ";".join(groups)
        assert tuple(rows[i])[1:] == (*(counts or [0, 0]), len(groups), len(links), sum(held[p] == highest[p[0]] for p in links),
                                      sum(held[p] for p in links), sha(";".join(groups)) if groups else ""), texts[i]
    assert not shown[texts.index("a▁b")]  # the second tokenizer reads this sign as a space
    assert token_alignment.token_link_counts(table(spark, []), *PAIR, f"{scratch}/empty").count() == 0


def test_links_are_looked_up_over_several_files(spark, scratch, monkeypatch):
    docs = table(spark, TEXTS)
    one = token_alignment.token_link_counts(docs, *PAIR, f"{scratch}/one").collect()
    monkeypatch.setattr(token_alignment, "_PAIRS_PER_FILE", 20)
    assert sorted(one) == sorted(token_alignment.token_link_counts(docs, *PAIR, f"{scratch}/many").collect())


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(1)
    for n, k, m in ((1, 1, 1), (0, 40, 40), (17, 33, 65), (64, 64, 64), (100, 31, 47)):
        a, b = rng.integers(-1 << 25, 1 << 25, (n, k)), rng.integers(-1 << 25, 1 << 25, (k, m))
        assert (strassen(a, b) == a @ b).all()


def test_hard_negatives_agree_with_brute_force(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(i, i % 3, [float(x) for x in rng.normal(size=5).round(1)]) for i in range(120)]
    rows += [(i, 0, rows[0][2]) for i in range(120, 130)]  # ties
    rows += [(200, None, rows[0][2]), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [float("nan")]), (204, 1, [float("inf")]),
             (None, 1, [1.0]), (205, 2, [1.0, 2.0]), (206, 0, []), (50, 0, rows[50][2])]  # short vectors, a repeated id
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<float>, row int, vector string")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, scratch).collect()

    sound = [(i, label, np.pad(np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), (0, 5 - len(v))))
             for i, label, v in rows if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    want = []
    for n, (anchor, label, vector) in enumerate(sound):
        if anchor % 10:
            continue
        near = sorted((-int(vector @ v), i, k, own) for k, (i, own, v) in enumerate(sound) if k != n)
        for score, positive, *_ in [x for x in near if x[3] == label][:5]:
            inside = [x for x in near if x[3] != label and -50 * score <= -100 * x[0] <= -95 * score]
            want += [(anchor, positive, r, x[1], -score, -x[0]) for r, x in enumerate(inside[:3], 1)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 50


def test_no_vectors_give_no_negatives(spark, scratch):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(none, F.col("vec_id") % 10 == 0, scratch).count() == 0


def test_the_library_gets_each_distinct_word_once_and_whole_texts_keep_its_ids():
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    encoder, given = LibraryIds(Path(path).read_text(encoding="utf-8")), []
    encode_words = encoder._words._encode
    encoder._words._encode = lambda words: given.extend(words) or encode_words(words)
    texts = ["Harbour, harbour. (HARBOUR) harbour's", "harbour\u00a0harbour!'s", None, "", " \n"]
    # made up for this test: special tokens, separators, letters with long lower-case forms, unknown characters
    texts += ["a<|endoftext|>b", "x\x1cy\x85z", "\u0130\u03a3 cafe\u0301 12\u00bd", "\U0001f600\u4e2d\u6587 \u0378"]
    rows = encoder.encode(texts) + encoder.encode(texts[:2])
    assert given.count("harbour") == 1 and len(given) == len(set(given))
    library = Tokenizer.from_file(path)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts + texts[:2]]
    assert [np.frombuffer(r, "<i4").tolist() for r in rows] == expected
