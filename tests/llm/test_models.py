"""Mixing, packing, language model, language and toxicity detection, web archives.  All texts are made up."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import katz
from riskloom.llm.batches import expand, squeeze
from riskloom.llm.language import BUCKETS, language_detector, proportions, trigrams
from riskloom.llm.mixing import mix_sources, mixture
from riskloom.llm.packing import best_fill, pack_documents
from riskloom.llm.toxicity import BlockMaxIndex, toxicity_scorer, without_copies
from riskloom.llm.warc import (assemble_captures, page_of, parse_archive, payload_digest, read_records, record_id,
                               write_archives)
from riskloom.session import work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_mix_meets_targets(spark):
    rng = random.Random(0)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(900, None, "d"), (901, "one", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    by = defaultdict(lambda: [0, 0, 0])
    for r in mixture(docs).collect():
        assert r["copies"] <= 3
        by[r["source"]] = [r["source_size"], r["target"], by[r["source"]][2] + r["size"] * r["copies"]]
    assert sum(t for _, t, _ in by.values()) == pytest.approx(sum(s for s, _, _ in by.values()))
    assert by["tiny"][1] == 3 and by["d"][1] == 0
    for size, target, taken in by.values():
        assert target <= 3 * size and abs(taken - target) <= max(60, 0.05 * target)
    assert mix_sources(docs).columns == docs.columns
    assert mix_sources(docs).count() == sum(r["copies"] for r in mixture(docs).collect())
    assert mix_sources(docs.where("false")).count() == 0


def test_best_fill_is_the_closest():
    rng = random.Random(3)
    for _ in range(40):
        counts = Counter(rng.randrange(2, 40) for _ in range(6))
        room = rng.randrange(1, 90)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= room}
        used = best_fill(counts, sorted(counts), room)
        assert sum(k * n for k, n in used.items()) == max(sums) and all(n <= counts[k] for k, n in used.items())


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "Loan|s", "don't", "übung", "x\x1fy", "<|endoftext|>", "|", "12", "İstanbul", "İ.", "Straße,", "a).", "SOS!?", "Zoë&&&", "it's.", "a_b_"], k=rng.randrange(900)))
             for _ in range(60)] + [None, "", "word " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(docs, TOKENIZER).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = len(ids)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        joined = [t for start in sorted(pieces[i]) for t in pieces[i][start]]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= 2048 and at & (at - 1) == 0


def test_squeezed_integers():
    for values in ([], [0, 0], [1, 255, 256, 1 << 40], [-1, 5]):
        assert expand(squeeze(np.array(values, np.int64))).tolist() == values


def test_copies_leave_the_discounts_in_place():
    plain = np.array([0, 3600, 900, 400, 225, 144, 100])
    assert katz.discounts(plain)[1:] == pytest.approx([0.4, 0.6, 0.7, 0.76, 0.8], abs=0.001)
    copied = plain + [0, 0, 0, 0, 0, 150, 0]  # words that only five copies of one text hold
    assert katz.discounts(copied) == pytest.approx(katz.discounts(plain), abs=0.08)
    for few in ([0] * 7, [0, 0, 3, 0, 0, 0, 0], [0, 1, 5, 9, 0, 0, 2], [0, 9, 0, 0, 0, 0, 1]):
        assert all(0 < f < 1 for f in katz.discounts(np.array(few))[1:])


def test_language_model_equals_a_plain_one(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefghij", weights=range(1, 11), k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "never seen", "A a"]
    held = lambda i: i % 5 == 1 or i > 60
    tokens = [(t or "").lower().split() + [""] for t in texts]
    single, pair = Counter(), Counter()
    for i, t in enumerate(tokens):
        if not held(i):
            single.update(t)
            pair.update(zip([None] + t, t))
    factor = {k: katz.discounts(np.array([0] + [sum(c == r for c in n.values()) for r in range(1, 7)]))
              for k, n in (("single", single), ("pair", pair))}
    cut = lambda c, k: c * factor[k][c] if c <= katz.DISCOUNTED else c
    total = sum(single.values())
    freed = total - sum(cut(c, "single") for c in single.values())
    p1 = lambda w: cut(single[w], "single") / (total + (freed == 0)) if single[w] else (freed or 1) / (total + (freed == 0))
    after = defaultdict(dict)
    for (v, w), c in pair.items():
        after[v][w] = c

    def p2(v, w):
        seen = after[v]
        if not seen:
            return p1(w)
        n = sum(seen.values())
        free = n - sum(cut(c, "pair") for c in seen.values())
        extra = abs(free) < 1e-9
        if w in seen:
            return cut(seen[w], "pair") / (n + extra)
        return (free + extra) / (n + extra) / (1 - sum(map(p1, seen))) * p1(w)

    for v in [None, "a", "j"]:
        assert sum(p2(v, w) for w in single) + p2(v, "unknown") == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in katz.score_texts(docs, (F.col("doc_id") % 5 == 1) | (F.col("doc_id") > 60)).collect()}
    for i, t in enumerate(tokens):
        assert got[i].score == pytest.approx(sum(math.log10(p2(v, w)) for v, w in zip([None] + t, t)), abs=1e-4)
        assert (got[i].n_tokens, got[i].n_known, got[i].held_out) == (len(t), sum(w in single for w in t), held(i))
    assert katz.score_texts(docs.where("false"), F.lit(False)).count() == 0


def test_languages_and_mixtures(spark):
    rng = random.Random(6)
    stems = {"xx": ["kato", "miru", "sane", "toki"], "yy": ["brünf", "glörst", "schwelp", "drumpf"]}
    text = lambda lang, n: " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang]) for _ in range(n))
    train = spark.createDataFrame([(text(l, 30), l) for l in stems for _ in range(20)] + [(None, "xx"), ("zzz", None)],
                                  "text string, lang string")
    detect = language_detector(train)
    cases = [text("xx", 20), text("yy", 20), text("xx", 60) + " " + text("yy", 30), None, "", "123 !?"]
    got = [r.f for r in spark.createDataFrame(list(enumerate(cases)), "i int, text string").orderBy("i")
           .select(detect(F.col("text")).alias("f")).collect()]
    assert [g.lang for g in got] == ["xx", "yy", "xx", "und", "und", "und"]
    assert set(got[0].mixture) == {"xx"} and got[2].mixture["yy"] == pytest.approx(1 / 3, abs=0.05)


def test_a_text_may_mix_all_languages():
    rng = random.Random(9)
    letters = ["abcd", "efgh", "ijkl", "mnop", "qrst"]
    text = lambda k, n: [bytes(rng.choices(letters[k].encode(), k=6)) for _ in range(n)]
    counts = np.stack([np.bincount(trigrams(text(k, 3000))[0], minlength=BUCKETS) + 0.5 for k in range(5)], 1)
    table = np.log(counts / counts.sum(0)).astype(np.float32)
    mixed = proportions([sum((text(k, 40) for k in range(n)), []) for n in range(1, 6)], table)
    for n, share in enumerate(mixed, 1):
        assert share == pytest.approx([1 / n] * n + [0] * (5 - n), abs=0.02)


def test_toxicity(spark):
    rng = random.Random(7)
    plain = [f"w{i}" for i in range(300)]
    text = lambda toxic: " ".join(rng.choices(plain, k=40) + rng.choices(["vile1", "vile2", "vile3"], k=4) * toxic)
    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(600)] + [(600, None, False), (601, "", False)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows[:300]] + [(5, None), (None, 1)], "doc_id long, toxic int")
    score = toxicity_scorer(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text"))["score"].alias("s")).collect()}
    assert all((got[i] >= 0.7) == y for i, _, y in rows)
    blank = toxicity_scorer(docs, labels.where("false"))
    assert {r[0] for r in docs.select(blank(F.col("text"))["score"]).collect()} == {0.0}


def test_index_finds_the_exact_nearest():
    rng = random.Random(8)
    text = lambda y: [b"t%d" % rng.randrange(30 * y, 30 * y + 40) for _ in range(12)]
    labels = [i % 2 for i in range(700)]
    texts = [text(y) for y in labels]
    index = BlockMaxIndex(texts, labels, list(range(700)))
    dense = np.zeros((700, len(index.term)))
    for row, i in enumerate(index.ids):
        terms, weights = index.vector(texts[i])
        dense[row, terms] = weights
    for query in (text(0), text(1), texts[3]):
        terms, weights = index.vector(query)
        assert index.nearest(query)[1] == pytest.approx(np.sort(dense[:, terms] @ weights)[::-1][:15])


def test_rare_words_find_their_example():
    texts = [[b"the", b"word%d" % i, b"rare%d" % i] for i in range(200)]
    index = BlockMaxIndex(texts, [i % 2 for i in range(200)], list(range(200)))
    for i in (0, 7, 199):
        best, cosine = index.nearest(texts[i])
        assert index.ids[best[0]] == i and cosine[0] == pytest.approx(1)
        assert index.ids[index.nearest([b"rare%d" % i])[0]].tolist() == [i]


def test_a_shared_passage_makes_no_copy():
    licence = [b"licence%d" % i for i in range(40)]
    texts = [licence + [b"own%d-%d" % (i, j) for j in range(40)] for i in range(30)]
    assert without_copies(texts) == list(range(30))
    assert without_copies(texts + [t[:-2] + [b"new"] for t in texts] + [[], []]) == list(range(30)) + [60]


def test_archive_round_trip(spark):
    pages = [(3, "http://a/ b", "same\r\n\r\nWARC/1.1\r\n"), (1, None, "same\r\n\r\nWARC/1.1\r\n"), (2, "http://c", None),
             (9, "http://d", ""), (-5, "http://é", "ü" * 90_000)]
    path = work_dir(spark, "archive-test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {page_of(r.capture_id): r for r in assemble_captures(read_records(spark, path)).collect()}
    html = {i: (h or "").encode() for i, _, h in pages}
    assert set(got) == set(html)
    for i, r in got.items():
        assert (r.response.payload_digest, r.response.payload_bytes) == (payload_digest(html[i]), len(html[i]))
        assert [x.concurrent_to for x in r.requests + r.metadata] == [[r.capture_id]] * 2
    assert {i: page_of(r.response.refers_to) for i, r in got.items()} == {3: 1, 1: None, 2: None, 9: 2, -5: None}
    assert bytes(got[1].response.payload) == html[1]


def test_links_are_followed_from_either_side(spark):
    record = lambda kind, name, to: (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n" + "".join(
        f"WARC-Concurrent-To: {t}\r\n" for t in to) + "Content-Length: 2\r\n\r\nhi\r\n\r\n").encode()
    content = record("response", "r", ["q"]) + record("request", "q", []) + record("metadata", "m", ["r"]) + record("request", "x", [])
    content += record("request", "q2", ["r"]) + record("metadata", "m2", ["r"])
    rows = [tuple(r[k] for k in ("record_id", "type", "concurrent_to")) for r in parse_archive(content)]
    got = {r.capture_id: r for r in assemble_captures(spark.createDataFrame(
        rows, "record_id string, type string, concurrent_to array<string>")).collect()}
    assert [x.record_id for x in got["r"].requests + got["r"].metadata] == ["q", "q2", "m", "m2"]
    assert got["x"].response is None and [x.record_id for x in got["x"].requests] == ["x"] and got["x"].metadata == []
    assert page_of(record_id(None)) is None and page_of(record_id(-(1 << 63))) == -(1 << 63)
