"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import gc
import hashlib
import os
import random
import re
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipscope.llm import bpe, contamination, html_text, near_duplicates, perfect_hash, sharding, toxicity, warc
from clipscope.llm.near_duplicates import near_duplicate_groups
from clipscope.llm.nearest_vectors import nearest
from clipscope.llm.repeated_passages import delete_repeated_passages
from clipscope.llm.token_files import find_documents, ids_crc32, read_documents, write_token_files

DOCS = "doc_id long, text string, token_ids string, cut_words string, slot string, component string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(seed, n, size=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def table(spark, texts):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \t\n", "word", "Ünïcode ß İ Σ <|endoftext|> 'll 12三", "a" * 5000, "ha " * 3000, "word", "word"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def test_encoding_and_decoding_agree_with_the_tokenizers_library(spark, library):
    rows = {r.doc_id: r for r in bpe.token_digests(table(spark, ODD), TOKENIZER).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.token_digests(table(spark, []), TOKENIZER).count() == 0


def test_token_files_hold_every_document_in_order_and_by_key(spark, library, scratch):
    docs = table(spark, ODD).union(table(spark, [None, "twice"])).union(
        table(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    files = write_token_files(docs, f"{scratch}/tokens", TOKENIZER, end_id=2, ids_per_file=100)
    rows = sorted(read_documents(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.token_ids) for r in rows])[:-1].tolist()
    texts = ["no id", *(t for i, first in enumerate(ODD) for t in ([first, (None, "twice")[i]] if i < 2 else [first]))]
    encoded = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert sorted((r.doc_id or 0, r.token_ids) for r in rows) == sorted(zip([r.doc_id or 0 for r in rows], encoded, strict=True))
    sums = read_documents(files).select("start", ids_crc32("token_ids").alias("crc")).collect()
    assert {r.start: r.crc for r in sums} == {r.start: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.token_ids)) for r in rows}
    keys = spark.createDataFrame([(1,), (1,), (6,), (77,), (None,)], "doc_id long")
    found = find_documents(files, keys).collect()
    assert sorted((r.doc_id, len(r.token_ids)) for r in found) == sorted(
        (r.doc_id, len(r.token_ids)) for r in rows if r.doc_id in (1, 6))
    assert read_documents(write_token_files(table(spark, []), f"{scratch}/none", TOKENIZER)).count() == 0


def test_perfect_hash_is_minimal_and_rejects_most_other_keys():
    keys = np.random.default_rng(1).permutation(50_000).astype(np.uint64)
    index = perfect_hash.PerfectHash.build(keys[:20_000], np.arange(20_000))
    assert sorted(index.slots(keys[:20_000])) == list(range(20_000))
    assert (index.find(keys[:20_000]) == np.arange(20_000)).all()
    assert (index.find(keys[20_000:]) >= 0).mean() < 0.001


def test_near_duplicate_groups_match_brute_force(spark, scratch):
    base, chain = words(1, 300), words(2, 200)
    texts = [" ".join(base)] * 3 + ODD
    for i in range(40):  # near copies of one text, and a chain whose ends differ
        copy = list(base)
        for k in random.Random(i).sample(range(300), 1 + i % 9):
            copy[k] = "changed"
        texts.append(" ".join(copy))
        texts.append(" ".join(chain[4 * i % 80:] + [f"c{i}x{j}" for j in range(4 * i % 80)]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           near_duplicate_groups(table(spark, texts), f"{scratch}/near", words=3, percent=85).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a & b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicate_groups(table(spark, []), f"{scratch}/no-rows").count() == 0


def test_unlucky_sketches_of_near_duplicates_reach_the_exact_check():
    """At similarity 0.85, fewer than 66 of 100 registers agree in about one of a million pairs."""
    least, differ, size = near_duplicates._slack(0.85), np.array([17]), np.array([1000.0])
    assert near_duplicates.may_reach(least, differ, differ, size, size).all()


def test_repeated_passages_are_cut_from_later_texts_only(spark, scratch):
    passage, own = " ".join(words(3, 70)), [" ".join(words(10 + i, 60)) for i in range(4)]
    short = " ".join(words(4, 40))
    texts = [f"{own[0]} {passage} {short}", f"{own[1]}\n{passage.upper()} {own[2]}", f"{short} {own[3]}", own[0], *ODD[:6]]
    rows = {r.doc_id: r for r in delete_repeated_passages(table(spark, texts), f"{scratch}/cut").collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2]
    assert rows[1].text == f"{own[1]}\n{own[2]}" and rows[1].cut_words == 70
    assert rows[3].text == "" and rows[3].cut_words == 60
    assert [rows[i].text for i in range(4, 10)] == ODD[:6]
    assert delete_repeated_passages(table(spark, []), f"{scratch}/nothing").count() == 0


def test_repeated_passages_are_compared_with_all_earlier_texts(spark, scratch):
    """An earlier excerpt, too short to count, hides no later copy; every passage is held against brute force."""
    rng = random.Random(6)
    texts = []
    for i in range(30):  # an excerpt before two whole copies
        passage, at = words(100 + i, 51 + i % 10), rng.randrange(12)
        texts += [words(200 + i, 30) + passage[at: at + 40] + words(300 + i, 30), words(400 + i, 30) + passage + words(500 + i, 30),
                  words(600 + i, 30) + passage + words(700 + i, 30)]
    for _ in range(60):  # pieces of one long text, and periodic text
        at, period = rng.randrange(300), rng.randrange(1, 60)
        texts.append(words(8, 400)[at: at + rng.randrange(20, 120)] + (words(9, period) * 200)[: rng.randrange(200)] + words(rng.random(), 9))
    seen, expected = {}, []
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - 49):
            text_before, place = seen.setdefault(tuple(text[k: k + 50]), (i, k))
            if text_before < i or k >= place + 50:
                gone.update(range(k, k + 50))
        expected.append(" ".join(w for k, w in enumerate(text) if k not in gone))
    rows = {r.doc_id: r.text for r in delete_repeated_passages(table(spark, [" ".join(t) for t in texts]), f"{scratch}/all").collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_benchmark_items_are_found_with_slight_changes(spark):
    items = [" ".join(words(20 + i, n)) for i, n in enumerate((15, 22, 35, 59, 120))] + ["too short", None, ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    filler = [" ".join(words(40 + i, 37 + i)) for i in range(6)]
    long = items[4].split()
    long[60] = "other"
    texts = [f"{filler[i]} {items[i].upper()} {filler[i + 1]}" for i in range(4)] + [" ".join(long), *filler, *ODD]
    texts.append(" ".join(items[3].split()[:30]))  # half an item is no leak
    found = contamination.find_items(table(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]
    assert all(r.similarity == 1 for r in found if r.doc_id < 4)
    assert contamination.find_items(table(spark, []), bench).count() == 0
    assert contamination.find_items(table(spark, texts), bench.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(12, 8))[rng.integers(0, 12, 600)] + 0.3 * rng.normal(size=(600, 8))
    points[100:160] = points[100]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(700, None), (720, [0.0] * 8), (740, [float("nan")] * 8), (760, [None] * 8), (None, [1.0] * 8), (780, [1.0])]
    got = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "id % 20 = 0", k=5, share=1.0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 600, 20):
        scores = np.array([sum(a * b for a, b in zip(points[q], p, strict=True)) for p in points])
        scores[q] = -np.inf
        assert found[q] == np.lexsort((np.arange(600), -scores))[:5].tolist()
    assert len(found) == 30
    some = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0", k=5).collect()
    assert np.mean([r.vec_id in found[r.query_id] for r in some]) >= 0.9
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), "id % 20 = 0").count() == 0


PAGE = "<html><head><title>t</title><script>var a='</p>';</script></head><body>{}</body></html>"


def test_main_text_leaves_out_template_and_furniture(spark, scratch):
    marked = PAGE.format("<nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>One <b>bold</b>"
                         " word<br>more<p>Two</article><div id=comments><p>First!</p></div><footer>(c)</footer>")
    plain = [PAGE.format(f"<div>Site menu</div><p>Story {i}</p><div>All rights</div>") for i in range(2)]
    pages = [(1, "http://a.example/x", marked), (2, "http://b.example/n/1", plain[0]), (3, "http://b.example/n/2", plain[1]),
             (4, None, None), (5, "no url", ""), (6, "http://c.example/", "<p>alone &lt;3 <!-- gone --> here")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/pages").collect()}
    assert got[1] == "A & B One bold word more Two" and got[6] == "alone <3 here"
    assert got[4] == got[5] == ""
    assert got[2] == "Story 0" and got[3] == "Story 1"


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(25))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = [a[i] for i in sorted(html_text.common_lines(a, b, step=rng.choice((1, 4, 256))))]
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(x in rest for x in shared)


def test_the_nearest_page_decides_on_marked_pages_too(spark, scratch):
    """Lines beside the article go only if the next page has them; shared lines of the article stay."""
    pages = [(i, f"http://a.example/{i}", PAGE.format(f"<div>Site line</div><div>By writer {i}</div><article><p>Agency text</p><p>Story {i}</p>"
                                                      f"</article><footer>No. {i}</footer>")) for i in range(6)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(table, f"{scratch}/marked").collect()}
    assert got == {i: f"By writer {i} Agency text Story {i}" for i in range(6)}


def test_template_goes_from_copies_and_at_the_edges_of_tasks(spark, scratch):
    stories = [0, 1, 1, 1, 1, *range(2, 30)]
    pages = [(i, f"http://a.example/{i:02d}", PAGE.format(f"<div>Site menu</div><p>Story {k}</p><div>All rights</div>")) for i, k in enumerate(stories)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many tasks with few pages each
    try:
        got = {r.page_id: r.text for r in html_text.extract_main_text(table, f"{scratch}/copies").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i: f"Story {k}" for i, k in enumerate(stories)}
    assert html_text.extract_main_text(table.limit(0), f"{scratch}/no-pages").count() == 0


def test_wrappers_and_topics_are_no_furniture():
    body = "<nav>Menu</nav>{}<div class='comment-list'><p>First!</p></div><form><p>Your name</p></form><footer>(c)</footer>"
    article = ("<article><p>A long enough story</p><section id='discussion'>It is discussed</section><div id=related-work>Others did it</div>"
               "<div class='share-buttons'>Share</div></article>")
    story = "A long enough story It is discussed Others did it"
    for wrapper in ("<form id='form1'>{}</form>", "<div class='layout has-sidebar'>{}</div>", "<div class='search-page'>{}</div>",
                    "<div class='sidebar'>{}</div>", "{}"):
        assert html_text.main_text(html_text.text_lines(PAGE.format(wrapper.format(body.format(article)))), None) == story
    for wrapper in ("<form id='form1'>{}</form>", "<div class='layout has-sidebar'>{}</div>"):
        page = PAGE.format(wrapper.format("<nav>Menu</nav><p>A story without an article</p><footer>(c)</footer>"))
        assert html_text.main_text(html_text.text_lines(page), None) == "A story without an article"
    card = PAGE.format("<p>The story</p><aside><article>Another story</article></aside><div id=comments><article>First!</article></div>")
    assert html_text.main_text(html_text.text_lines(card), None) == "The story"


def test_archives_round_trip_with_one_response_per_payload(spark, scratch):
    pages = [(1, "http://a/ü?b=1\r\n", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://d", ""), (5, "http://e", "<p>é\r\n\r\n</p>")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc", bytes_per_file=400)
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert bytes(rows[5].payload).decode() == pages[4][2] and rows[1].payload_bytes == 4
    assert rows[1].payload_digest == rows[2].payload_digest
    assert warc.read_records(index.where("page_id = 5")).count() == 1


def test_shards_are_even_stable_and_complete(spark, scratch):
    names = [f"s{i}" for i in range(10)]
    table_10, table_9 = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    sizes = np.bincount(table_10)
    assert sizes.max() - sizes.min() <= 1
    kept = [a == b for a, b in zip(table_10, table_9, strict=True) if a != 9]
    assert np.mean(kept) > 0.8
    written = sharding.write_shards(table(spark, ODD), ["doc_id"], names, f"{scratch}/shards", 1009)
    assert sorted((r.doc_id, r.text or "") for r in written.collect()) == [(i, t or "") for i, t in enumerate(ODD)]


def test_toxicity_is_learned_from_labels_and_tolerates_inserted_characters():
    rng = random.Random(5)
    plain = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5))) for _ in range(400)]
    texts, labels = [], []
    for i in range(600):  # made-up insults mark the toxic texts
        text = rng.choices(plain, k=30)
        if i % 5 == 0:
            text[rng.randrange(30)] = rng.choice(("zwoxek", "krudzhap"))
        texts.append(" ".join(text))
        labels.append(int(i % 5 == 0))
    scorer = toxicity.train(texts[:400], labels[:400])
    predicted = [s >= 0.3 for s in scorer.score(texts[400:])]
    assert np.mean([p == bool(y) for p, y in zip(predicted, labels[400:], strict=True)]) > 0.95
    insult, spaced, clean, empty = scorer.score(["you z-w-o-x-e-k!", "z w o x e k", plain[0], None])
    assert min(insult, spaced) >= 0.3 > max(clean, empty)
    assert len(set(toxicity.train(["a"], [0]).score(["x", ""]))) == 1


def test_a_worker_keeps_only_what_its_last_tasks_used():
    from clipscope.llm.bpe import per_worker

    class Kept(str):
        pass

    first = per_worker(Kept, "first")
    second = per_worker(Kept, "second")
    assert per_worker(Kept, "first") is first  # used again, so the second one goes next
    gone = weakref.ref(second)
    del second
    per_worker(Kept, "third")
    gc.collect()
    assert gone() is None and per_worker(Kept, "first") is first


def test_many_words_are_valued_together_as_each_alone(monkeypatch):
    terms = {t: w for t, w in zip(("^ab", "abb", "bab", "éab", "b$a", "ba$"), (0.5, -0.2, 0.3, 0.7, 0.1, 0.4), strict=True)}
    scorer = toxicity.WordScorer(terms, -0.25)
    rng = random.Random(3)
    words = ["", "ab", "zzzz", "éab", "😀ab", "ab" * 40] + ["".join(rng.choices("abcé", k=rng.randrange(3, 30))) for _ in range(200)]
    expected = []
    for word in words:
        parts = [toxicity.subsequences(p) for p in toxicity._parts(word)] if len(word) > 2 else []
        totals = [sum(w * terms.get(t, 0.0) for t, w in p.items()) / sum(w * w for w in p.values()) ** 0.5 for p in parts]
        expected.append(max([0.0, *totals]) - 0.25)
    monkeypatch.setattr(toxicity, "_AT_ONCE", 7)
    assert np.allclose(scorer.margins(words), expected, atol=1e-12)


def test_tokens_of_id_lists_are_joined_by_one_space():
    from clipscope.llm.bpe import id_lists, join_tokens

    rows = [np.array(ids, "<i4").tobytes() for ids in ([2, 0, 0], [], [1])]
    assert join_tokens(pa.array(["a", "", "é</w>"]), id_lists(rows)).to_pylist() == ["é</w> a a", "", ""]


def test_long_texts_are_worked_on_a_megabyte_at_a_time():
    from clipscope.llm.words import text_slices

    assert list(text_slices(pa.array(["x" * 600_000, None, "y" * 600_000, "z" * 3_000_000]))) == [(0, 2), (2, 3), (3, 4)]
