"""Near-duplicate embeddings by cross-polytope hashing.

A fast Hadamard transform after random sign flips rotates each vector; its hash is the axis it then
lies closest to.  Several hashes make a bucket, several tables make up for neighbours that fall
apart in one of them, and each vector is also listed under the buckets it nearly fell into
(multiprobe).  Buckets first hold only a short sketch of each vector, the signs of ``BITS`` random
projections; vectors whose sketch is close to another's there follow, and are compared exactly, in
double precision.

A pair that meets in several buckets counts only in the one with the smallest key both are listed
under, so links are counted without ever listing pairs.  Equal vectors are merged first and count by
their number; a bucket with more than ``BLOCK`` vectors is compared block against block in separate
tasks.

Defined results: a vector that is NULL, empty, zero, or holds a NULL or non-finite component links
with nothing; vectors of different lengths never link; an empty table gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.staging import key_runs, saved

THRESHOLD = 0.9
BLOCK = 1024
ROTATIONS = 3
MISSED = 1e-3
BITS = 128


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows of ``x``; their length is a power of two."""
    rows, n = x.shape
    step = 1
    while step < n:
        pairs = x.reshape(rows, n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, n)
        step *= 2
    return x


def bucket_keys(x: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Keys of the buckets each row of ``x`` is listed under: ``tables * (hashes + 1)`` per row."""
    n = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    rng, keys = np.random.default_rng(x.shape[1]), []
    for table in range(tables):
        nearest, second = [], []
        for _ in range(hashes):
            y = x
            for _ in range(ROTATIONS):
                y = hadamard(y * rng.choice([-1.0, 1.0], n))
            size = np.abs(y)
            for found in (nearest, second):
                axis = size.argmax(1)[:, None]
                found.append((2 * axis + (np.take_along_axis(y, axis, 1) > 0))[:, 0].astype(np.uint64))
                np.put_along_axis(size, axis, -1.0, 1)
        for probe in range(hashes + 1):
            key = np.full(len(x), (table + 1 << 32) + (n << 44), np.uint64)
            for i in range(hashes):
                key = (key ^ (second if i + 1 == probe else nearest)[i]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            keys.append(key.view(np.int64))
    return np.stack(keys, 1)


def sketches(x: np.ndarray) -> np.ndarray:
    """On which side of ``BITS`` random planes each row of ``x`` lies, as 64-bit words."""
    planes = np.random.default_rng(x.shape[1] + 1).normal(size=(x.shape[1], BITS))
    return np.packbits(x @ planes > 0, axis=1).view(np.int64)


def most_differing(threshold: float) -> int:
    """Bits in which sketches of vectors with cosine ``threshold`` differ at most, but for one pair in a million."""
    share = math.acos(threshold) / math.pi
    return math.ceil(BITS * share + 5 * math.sqrt(BITS * share * (1 - share)))


def shared_table(dims: int, hashes: int, threshold: float = THRESHOLD, pairs: int = 500, tables: int = 4) -> float:
    """How likely two vectors of ``dims`` components and cosine ``threshold`` share a bucket of one table.

    Measured on random pairs, the same ones each time.
    """
    rng = np.random.default_rng(dims)
    x, y = rng.normal(size=(2, pairs, dims))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y *= (math.sqrt(1 - threshold ** 2) / np.maximum(np.linalg.norm(y, axis=1), 1e-12))[:, None]
    keys = [bucket_keys(v, hashes, tables).reshape(pairs, tables, 1, -1) for v in (x, threshold * x + y)]
    return float((keys[0] == np.swapaxes(keys[1], 2, 3)).any((2, 3)).mean())


def layout(rows: int, dims: int = 64, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Hashes per bucket and number of tables for ``rows`` vectors of up to ``dims`` components.

    Buckets grow with the table so that their mean size stays the same; the number of tables keeps
    the share of missed pairs below ``MISSED``.
    """
    hashes = max(2, round(math.log(max(rows, 1)) / math.log(2 * max(dims, 2))))
    shared = min(max(shared_table(dims, hashes, threshold), 1e-3), 1 - 1e-3)
    return hashes, math.ceil(math.log(MISSED) / math.log(1 - shared))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node its edges ``a - b`` lead to."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(key, ids, copies, cells, x, keys, threshold):
    """Links that count in this bucket, per member, and an edge from each linked member to a root."""
    x = x / np.sqrt(np.square(x).sum(1))[:, None]
    a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
    if cells.any():  # two blocks of a large bucket: pairs within a block are compared elsewhere
        across = cells[a] != cells[b]
        a, b = a[across], b[across]
    links = np.zeros(len(ids), np.int64)
    for i in range(0, len(a), 1 << 14):
        p, q = a[i: i + (1 << 14)], b[i: i + (1 << 14)]
        shared = (keys[p][:, :, None] == keys[q][:, None, :]).any(2)
        first = np.where(shared, keys[p], np.iinfo(np.int64).max).min(1) == key
        np.add.at(links, p[first], copies[q[first]])
        np.add.at(links, q[first], copies[p[first]])
    return links, ids[local_roots(len(ids), a, b)]


def _by_length(vectors):
    """Per length of the arrays in ``vectors``, the positions of those arrays and their values as a matrix."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    starts = np.r_[0, np.cumsum(sizes)]
    for n in np.unique(sizes):
        own = np.flatnonzero(sizes == n)
        yield own, values[starts[own][:, None] + np.arange(n)]


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component_id`` per row of ``vectors``."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = (F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    digest = [F.xxhash64("v").alias("h"), F.xxhash64("v", F.lit(1)).alias("g")]
    distinct = saved(rows.where(usable).groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
                     .select("rep", "copies", "v", *digest), "distinct-vectors")
    count, dims = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    hashes, tables = layout(count, dims, threshold)

    def code(batches):
        for batch in batches:
            for own, x in _by_length(batch.column(1)):
                x = x / np.abs(x).max(1)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)), pa.array(list(bucket_keys(x, hashes, tables)), pa.list_(pa.int64())),
                     *[pa.array(word) for word in sketches(x).T.copy()]], ["rep", "keys", *words])

    words = [f"sketch_{i}" for i in range(BITS // 64)]
    listed = saved(distinct.select("rep", "v").mapInArrow(
        code, "rep long, keys array<long>, " + ", ".join(f"{w} long" for w in words)), "listed-vectors")
    large = saved(listed.select(F.explode(F.array_distinct("keys")).alias("key")).groupBy("key").count()
                  .where(F.col("count") > BLOCK)
                  .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-buckets")

    def dealt(rows: DataFrame) -> DataFrame:
        """``rows`` once per cell: a bucket, or two blocks of a large one."""
        block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
        found = (rows.withColumn("key", F.explode(F.array_distinct("keys"))).join(F.broadcast(large), "key", "left")
                 .withColumn("block", F.coalesce(block, F.lit(0)))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))))
        side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
        return found.withColumn("side", side.cast("byte")).withColumn(
            "cell", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))

    most = most_differing(threshold)

    def meet(batches):
        for table, starts, ends in key_runs(batches):
            cell, ids, side = (table.column(i).to_numpy() for i in range(3))
            sketch = np.stack([table.column(i).to_numpy() for i in range(3, table.num_columns)], 1).view(np.uint64)
            close = np.zeros(len(ids), bool)
            several = ends - starts > 1
            for s, e in zip(starts[several], ends[several]):
                near = sum(np.bitwise_count(w[:, None] ^ w[None, :]) for w in sketch[s:e].T) <= most
                np.fill_diagonal(near, False)
                if side[s:e].any():
                    near &= side[s:e, None] != side[None, s:e]
                close[s:e] = near.any(1)
            if close.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[close]), pa.array(cell[close])], ["rep", "cell"])

    met = saved(dealt(listed).select("cell", "rep", "side", *words).repartition("cell").sortWithinPartitions("cell")
                .mapInArrow(meet, "rep long, cell long"), "close-vectors")
    met = met.groupBy("rep").agg(F.collect_set("cell").alias("cells"))
    close = dealt(distinct.select("rep", "copies", "v").join(met, "rep").join(listed.select("rep", "keys"), "rep")).where(
        F.array_contains("cells", F.col("cell"))).select("cell", "key", "rep", "copies", "side", "v", "keys")

    def compare(batches):
        for table, starts, ends in key_runs(batches):
            key, ids, copies, side = (table.column(i).to_numpy() for i in range(1, 5))
            vectors, keys = table.column(5).combine_chunks(), table.column(6).combine_chunks()
            keys = keys.flatten().to_numpy().reshape(len(ids), -1)
            found = []
            for s, e in zip(starts, ends):
                for own, x in _by_length(vectors.slice(s, e - s)):
                    if len(own) < 2:
                        continue
                    own = own + s
                    x = x / np.abs(x).max(1)[:, None]
                    links, root = _compare(key[s], ids[own], copies[own], side[own], x, keys[own], threshold)
                    some = (links > 0) | (root != ids[own])
                    if some.any():
                        found.append((ids[own][some], links[some], root[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["rep", "links", "root"])

    links = saved(close.repartition("cell").sortWithinPartitions("cell")
                  .mapInArrow(compare, "rep long, links long, root long"), "vector-links")
    roots = connected_components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    roots = saved(roots, "vector-roots")
    first = roots.join(distinct.select(F.col("rep").alias("node")), "node").groupBy("component").agg(
        F.min("node").alias("component_id"))
    named = roots.join(first, "component").select(F.col("node").alias("rep"), "component_id")
    counted = links.groupBy("rep").agg(F.sum("links").alias("links"))
    labels = (distinct.drop("v").join(counted, "rep", "left").join(named, "rep", "left")
              .select("h", "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "rep").alias("component_id")))
    return (rows.select("id", F.when(usable, digest[0]).alias("h"), F.when(usable, digest[1]).alias("g"))
            .join(labels, ["h", "g"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
