"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

import random
from collections import Counter

import pytest

from riskloom.llm import spelling
from riskloom.llm.spelling import count_words, spelling_variants


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(counts, ratio=10):
    rows, forms = {}, {}
    for w in counts:
        found = sorted((-counts[x], x) for x in counts if near(w, x))
        forms[w] = found[0][1] if found and -found[0][0] >= ratio * counts[w] else None
        rows[w] = len(found)
    out = set()
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, form, root, counts[w], rows[w], counts[form] if form else None))
    return out


def slips(rng, word):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("aé") + word[i:], word[:i] + "b" + word[i + 1:]])


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng, counts = random.Random(block), {}
    for _ in range(25):
        word = "".join(rng.choices("abéz", k=rng.randrange(3, 14)))
        for _ in range(6):
            counts[word] = rng.choice([2, 20, 20, 200, 2500])
            word = slips(rng, word) or "ab"
    counts |= {"a" * n: 10 ** (n % 4) for n in range(3, 70)} | {"same" + c: 5 for c in "abcdefghijklmnopqrstuvwxyzéüà"}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(words).collect()} == expected(counts)


def test_counts_whole_texts(spark):
    texts = [None, "", "Größere GRÖßERE größere-x2größere", "Éclairs éclairs", "naïveté " * 30_000, "short short", "once_upon"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    # Only A-Z is lower-cased.
    assert Counter({r["word"]: r["n"] for r in count_words(docs).collect()}) == {
        "größere": 3, "naïveté": 30_000}
    assert spelling_variants(count_words(docs.where("false"))).count() == 0
