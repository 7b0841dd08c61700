"""Exact, near and passage deduplication and vector links against brute force.  All texts are made up."""

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from riskloom.llm.components import _moved, connected_components
from riskloom.llm.exact import drop_exact_duplicates, duplicate_groups
from riskloom.llm.simhash import drop_near_duplicates, near_duplicates
from riskloom.llm.substrings import remove_repeats
from riskloom.llm.vectors import bucket_keys, layout, most_differing, near_vectors, sketches

DOCS = "doc_id long, text string, row string, digest string, key long"


def docs(spark, texts, start=0):
    """Rows with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i + start, t, f"r{i}", None, i) for i, t in enumerate(texts)], DOCS)


def smallest_reachable(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_exact_duplicates(spark):
    texts = ["A b", "a B", None, "", "Ä", "ä", "a b ", "x" * 200_000, "X" * 200_000] + ["same"] * 300
    for support in (1e-4, 0.2):  # nearly all groups broadcast, and only the large one
        got = {r["id"]: r for r in duplicate_groups(docs(spark, texts), support=support).collect()}
        groups = {}
        for i, t in enumerate(texts):
            groups.setdefault((t or "").encode().lower(), []).append(i)
        assert len(got) == len(texts)
        for text, ids in groups.items():
            for i in ids:
                assert (got[i]["keep_id"], got[i]["group_size"]) == (max(ids), len(ids))
                assert got[i]["digest"] == hashlib.sha256(text).hexdigest()
        left = drop_exact_duplicates(docs(spark, texts), support=support)
        assert left.columns == ["doc_id", "text", "row", "digest", "key"]
        assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_repeated_rows_leave_one(spark):
    twice = docs(spark, ["a b c d", None])
    assert drop_exact_duplicates(twice.union(twice)).count() == 2
    assert drop_near_duplicates(twice.union(twice)).count() == 2


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(i, t) for i in (None, 5) for t in ("red green blue pink", "one two three four", "RED green blue pink")]
    left = drop_near_duplicates(spark.createDataFrame(rows + rows[:1], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in left) == [(5, "one two three four"), (5, "red green blue pink")]
    left = drop_near_duplicates(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()
    assert len(left) == 2


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = [rng.choices("abcdefghijklmnop", k=400) for _ in range(6)]
    texts = [" ".join(w) for w in base]
    for words in base[:3]:
        for _ in range(15):
            copy = list(words)
            copy[rng.randrange(400)] = "Z"
            texts.append(" ".join(copy))
    texts += [None, "", "one", "one two", "ONE two"]

    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(len(texts), near)
    got = {r["id"]: r for r in near_duplicates(docs(spark, texts)).collect()}
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert sorted(r.doc_id for r in drop_near_duplicates(docs(spark, texts)).collect()) == sorted(set(want))


def test_edges_of_a_hub_are_joined_in_many_tasks(spark):
    """Made-up graph: one node with 20,000 neighbours, and 2,000 separate pairs."""
    edges = spark.range(1, 20001).selectExpr("0L AS a", "id AS b").union(
        spark.range(2000).selectExpr("-2 * id - 1 AS a", "-2 * id - 2 AS b"))
    parents = spark.range(-4000, 20001).selectExpr("id AS node", "id + 100000 AS parent")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.shuffle.partitions")}
    try:
        for k, v in zip(before, ("false", "-1", "8")):
            spark.conf.set(k, v)
        tasks = _moved(edges, "a", "b", parents, edges).groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("a") == 100000), F.count_if(F.col("a") < 100000)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(t[1] for t in tasks) == 20000 and sum(t[2] for t in tasks) == 2000
    assert max(t[1] for t in tasks) < 5000
    components = {(r.component, r["count"]) for r in connected_components(edges).groupBy("component").count().collect()}
    assert sorted(n for _, n in components) == [2] * 2000 + [20001]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (1, 0)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({got[i] for i in range(61)}) == 1 and len({got[i] for i in range(100, 150)}) == 1 and got[0] != got[100]


@pytest.mark.parametrize("seed", [0, 1])
def test_repeated_passages(spark, seed):
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(n)] for n in (12, 13, 14, 25, 60)]
    texts = [None, "", "a b"]
    for _ in range(40):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [str(rng.random()) for _ in range(rng.randrange(20))]
        texts.append(" ".join(words))
    words = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    got = {r.doc_id: r for r in remove_repeats(docs(spark, texts).repartition(3)).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text.decode() == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert sum(b - a for a, b in got[i].repeats) == len(gone)


def test_vector_links(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 20))
    vectors = [c + rng.normal(size=20) * s for c in centres for s in (0, 0.1, 0.2, 0.3)] + [centres[0]] * 5
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf")] + [1.0] * 19]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    root = smallest_reachable(len(vectors), near.tolist())
    links = np.bincount(near.ravel(), minlength=len(vectors))
    got = {r["id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = [got[i]["n_links"] for i in range(len(vectors))]
    assert (np.array(found) <= links).all() and sum(found) >= 0.98 * links.sum()
    assert np.mean([got[i]["component_id"] == root[i] for i in range(len(vectors))]) > 0.95
    assert all((got[1000 + i]["n_links"], got[1000 + i]["component_id"]) == (0, 1000 + i) for i in range(len(odd)))


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    from riskloom.llm import vectors
    monkeypatch.setattr(vectors, "BLOCK", 8)
    rng = np.random.default_rng(2)
    close = np.ones(16) + rng.normal(size=(60, 16)) * 0.02
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(close)], "vec_id long, embedding array<double>")
    assert {(r["n_links"], r["component_id"]) for r in near_vectors(frame).collect()} == {(59, 0)}


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("false")
    for found in (duplicate_groups(none), drop_exact_duplicates(none), near_duplicates(none), drop_near_duplicates(none),
                  remove_repeats(none), near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert found.count() == 0


@pytest.mark.parametrize("dims", [16, 64, 768])
def test_few_links_are_missed_at_any_length(dims):
    """Random pairs at the threshold share a bucket nearly always."""
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(2, 3000, dims))
    y -= (x * y).sum(1)[:, None] / np.square(x).sum(1)[:, None] * x
    y = 0.9 * x / np.linalg.norm(x, axis=1)[:, None] + math.sqrt(0.19) * y / np.linalg.norm(y, axis=1)[:, None]
    hashes, tables = layout(50_000, dims)
    a, b = (bucket_keys(v, hashes, tables) for v in (x, y))
    assert np.mean([not set(p).isdisjoint(q) for p, q in zip(a.tolist(), b.tolist())]) >= 0.995


def test_sketches_keep_close_vectors_and_spare_the_others():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(2, 5000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y /= np.linalg.norm(y, axis=1)[:, None]
    ours, close, others = (sketches(v).view(np.uint64) for v in (x, 0.9 * x + np.sqrt(0.19) * y, y))
    assert (np.bitwise_count(ours ^ close).sum(1) <= most_differing(0.9)).all()
    assert (np.bitwise_count(ours ^ others).sum(1) <= most_differing(0.9)).mean() < 0.001
