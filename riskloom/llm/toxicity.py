"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents (at most ``EXAMPLES`` per label, chosen by a hash of the id,
near-copies dropped) forms an inverted index of all their words; the words' document frequencies are
counted over all documents.  A document is compared with the examples by exact TF-IDF cosine, in which
words weigh more the more their presence depends on the label.  Examples lie in blocks, the index keeps
each word's largest weight per block, and a block is opened only if those bounds let it beat the
neighbours found so far.

The neighbours vote with weights that grow as the distance shrinks.  Leaving each example out in turn
gives votes with known labels; a monotone fit to them, weighted to the labels' true shares, turns a
vote into a probability.  The neighbours are returned as evidence.

Defined results: a NULL or empty text, and one that shares no word with the index, has no neighbour
and scores what such examples score; without labels every score is 0; repeated label rows count once,
and of conflicting ones the larger label; an empty table gives an empty result; extra columns are
carried along untouched.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLES = 1500
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 6
SHARPNESS = 2
DOUBT = 0.2  # weight of an undecided vote, so that distant neighbours alone prove little
DEPENDENCE = 25.0  # chi-square at which a word has its full weight; one unrelated word in about 2 million gets there
UNRELATED = 0.05  # weight of a word that doesn't depend on the label
COPY = 0.8
HASHES = 5  # miss one in 3,000 pairs that are just alike enough
NOT_WORDS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(NOT_WORDS).split()


def label_weights(texts: list[list[bytes]], labels) -> dict[bytes, float]:
    """Weight of each word of the examples, from ``UNRELATED`` to 1 as its presence depends on the label.

    The dependence is a chi-square with Yates' correction, so that single examples prove little.
    """
    toxic = Counter(w for t, y in zip(texts, labels) if y for w in set(t))
    found = Counter(w for t in texts for w in set(t))
    n, ones = len(texts), sum(1 for y in labels if y)

    def weight(w):
        a, both = toxic[w], found[w]
        spread = both * (n - both) * ones * (n - ones)
        chi_square = n * max(0.0, abs(a * n - both * ones) - n / 2) ** 2 / spread if spread else 0.0
        return UNRELATED + (1 - UNRELATED) * min(1.0, chi_square / DEPENDENCE)

    return {w: weight(w) for w in found}


def without_copies(texts: list[list[bytes]]) -> list[int]:
    """Positions of the texts left when near-copies of earlier ones left are dropped.

    Near-copies have at least ``COPY`` of their three-word shingles in common (Jaccard); only texts that
    share one of ``HASHES`` smallest shingle hashes are compared.  Words that only copies of one text hold
    would otherwise look typical of its label.
    """
    kept, shingles, sharing = [], {}, defaultdict(list)
    for i, text in enumerate(texts):
        own = {b" ".join(s) for s in zip(text, text[1:], text[2:])} or {b" ".join(text)}
        own = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
        smallest = [(k, int((own * np.uint64(xxhash.xxh64_intdigest(b"", k) | 1)).min())) for k in range(HASHES)]
        for j in {j for key in smallest for j in sharing[key]}:
            other = shingles[j]
            if min(len(own), len(other)) >= COPY * max(len(own), len(other)):
                common = len(np.intersect1d(own, other, assume_unique=True))
                if common >= COPY * (len(own) + len(other) - common):
                    break
        else:
            kept.append(i)
            shingles[i] = own
            for key in smallest:
                sharing[key].append(i)
    return kept


def _ranges(first: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions from ``first[i]`` up to ``first[i + 1]`` for each of ``items``, and how many each has."""
    size = first[items + 1] - first[items]
    return np.repeat(first[items] - np.cumsum(size) + size, size) + np.arange(size.sum()), size


class BlockMaxIndex:
    """Examples' TF-IDF vectors as postings by word, with the largest weight of each word and block.

    The postings of a word in a block are a cell; only cells that hold any are kept.  Words of over a
    quarter of the examples have a row of weights instead, which is faster than their postings.
    """

    def __init__(self, texts: list[list[bytes]], labels, ids, rows: int = 0, held: dict[bytes, int] | None = None):
        weights = label_weights(texts, labels)
        terms = sorted(weights)
        self.term = {w: i for i, w in enumerate(terms)}
        held = held or Counter(w for t in texts for w in set(t))
        counts = np.array([held.get(w, 1) for w in terms], float)
        self.idf = np.log1p((rows or len(texts)) / np.maximum(counts, 1)) * np.array([weights[w] for w in terms])
        vectors = [self.vector(t) for t in texts]
        # examples of one label that share their weightiest word lie together, which keeps the bounds low
        order = sorted(range(len(texts)), key=lambda i: (
            labels[i], int(vectors[i][0][vectors[i][1].argmax()]) if len(vectors[i][0]) else -1))
        self.labels = np.array([labels[i] for i in order], float)
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.blocks = -(-len(texts) // BLOCK)
        term = np.concatenate([vectors[i][0] for i in order] or [np.empty(0, int)]).astype(np.int64)
        weight = np.concatenate([vectors[i][1] for i in order] or [np.empty(0)])
        example = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        by_term = np.lexsort((example, term))
        term, example, weight = term[by_term], example[by_term], weight[by_term]
        frequent = np.bincount(term, minlength=len(terms)) * 4 > len(texts)
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        self.rows = np.zeros((frequent.sum(), len(texts)), np.float32)
        own = frequent[term]
        self.rows[self.row[term[own]], example[own]] = weight[own]
        term, self.example, self.weight = term[~own], example[~own].astype(np.int32), weight[~own]
        cell, start = np.unique(term * self.blocks + self.example // BLOCK, return_index=True)
        self.postings = np.r_[start, len(term)]
        self.most = np.maximum.reduceat(self.weight, start) if len(start) else self.weight
        self.block = (cell % max(1, self.blocks)).astype(np.int32)
        self.cells = np.searchsorted(cell, np.arange(len(terms) + 1) * self.blocks)

    def vector(self, text: list[bytes]):
        known = np.fromiter((self.term[w] for w in text if w in self.term), np.int64)
        terms, n = np.unique(known, return_counts=True)
        weight = (1 + np.log(n)) * self.idf[terms]
        return terms, weight / np.sqrt(np.square(weight).sum() or 1.0)

    def _open(self, cells, weights):
        """What ``cells`` add to the examples' cosines, given the weights of their words in the text."""
        at, size = _ranges(self.postings, cells)
        return np.bincount(self.example[at], self.weight[at] * np.repeat(weights, size), len(self.labels))

    def nearest(self, text: list[bytes], k: int = NEIGHBOURS, without: int = -1):
        """The ``k`` examples with the largest cosine above 0, and their cosines; ties by position."""
        terms, weights = self.vector(text)
        if not len(terms):
            return np.empty(0, int), np.empty(0)
        row = self.row[terms]
        cosine = (weights[row >= 0].astype(np.float32) @ self.rows[row[row >= 0]]).astype(float)
        terms, weights = terms[row < 0], weights[row < 0]
        cells, size = _ranges(self.cells, terms)
        weights, block = np.repeat(weights, size), self.block[cells]
        bound = np.bincount(block, weights * self.most[cells], self.blocks) + np.maximum.reduceat(
            cosine, np.arange(0, len(cosine), BLOCK))
        first = np.zeros(self.blocks, bool)
        first[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        now = first[block]
        cosine += self._open(cells[now], weights[now])
        if without >= 0:
            cosine[without] = 0
        least = np.partition(cosine, -k)[-k] if len(cosine) > k else 0.0
        rest = (~first & (bound >= least - 1e-6))[block]
        if rest.any():
            cosine = cosine + self._open(cells[rest], weights[rest])
            if without >= 0:
                cosine[without] = 0
        best = np.argsort(-cosine, kind="stable")[:k]
        return best[cosine[best] > 0], cosine[best][cosine[best] > 0]

    def vote(self, best, cosine) -> float:
        weight = cosine ** SHARPNESS
        return float((weight * self.labels[best]).sum() / (weight.sum() + DOUBT))


def monotone_fit(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step function closest to ``labels`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for x in np.unique(votes):
        own = votes == x
        pools.append([x, x, (weights * labels)[own].sum(), weights[own].sum()])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, a, b = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + a, pools[-1][3] + b]
    return (np.array([v for p in pools for v in p[:2]]), np.array([p[2] / p[3] for p in pools for _ in range(2)]))


def _document_counts(docs: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``terms`` occurs; ``terms`` is bounded by the examples' words."""
    def run(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                held.update(terms.intersection(words(text)))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(held), pa.binary()),
                                          "n": pa.array(list(held.values()), pa.int64())})

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "term binary, n long")
    return {bytes(r["term"]): r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def toxicity_scorer(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Callable[[Column], Column]:
    """Learn from ``labels`` and return a function from a text column to ``struct<score, evidence>``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL) and should hold only what may be learned
    from.  ``evidence`` lists the nearest examples with their label and cosine.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for y in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(
        "doc_id", F.col("text").cast("string").cast("binary").alias("text"), "toxic").collect()
    rows = sorted({r["doc_id"]: r for r in rows}.values(), key=lambda r: r["doc_id"])
    texts = [words(r["text"]) for r in rows]
    kept = without_copies(texts)
    texts, marks, ids = [texts[i] for i in kept], [rows[i]["toxic"] for i in kept], [rows[i]["doc_id"] for i in kept]
    held = _document_counts(docs, set().union(*texts))
    index = BlockMaxIndex(texts, marks, ids, docs.count(), held)

    at, sampled = {int(x): i for i, x in enumerate(index.ids)}, Counter(marks)
    votes = np.array([index.vote(*index.nearest(t, without=at[i])) for t, i in zip(texts, ids)])
    share = {y: shares.get(y, 0) / max(1, sampled[y]) for y in (0, 1)}
    curve = monotone_fit(votes, np.array(marks, float), np.array([share[y] for y in marks])) if ids else ([0.0], [0.0])

    @F.pandas_udf("score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        near = [index.nearest(words(t)) for t in texts]
        return pd.DataFrame({
            "score": np.interp([index.vote(*x) for x in near], *curve),
            "evidence": [[{"doc_id": int(index.ids[i]), "toxic": int(index.labels[i]), "cosine": float(c)}
                          for i, c in zip(*x)] for x in near]})

    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))
