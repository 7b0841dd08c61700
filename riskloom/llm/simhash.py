"""Near-duplicates by SimHash fingerprints and an inverted index on byte positions.

A fingerprint bit is set when it is set in more than half of the hashes of the text's word shingles.
Two fingerprints that differ in at most 3 of 64 bits differ in at most 3 of their 8 bytes, so they
agree in at least 5 byte positions.  That is the count filter: of all pairs in the index, only those
sharing 5 positional bytes can be near, and those are verified bit by bit.

A posting list per single byte would hold 1/256 of the corpus, and tallying its pairs would grow
with the square of the corpus.  The index therefore lists fingerprints under every choice of 5
positional bytes at once: two fingerprints meet in a list exactly when their tally reaches the
minimum.  Equal fingerprints are merged first, so copies cost nothing, and a list yields a spanning
forest of its near fingerprints, never all pairs.

Defined results: a NULL text and one without words have fingerprint zero and link like any other; a
text shorter than a shingle is one shingle; repeated rows and equal texts share a component; an
empty table gives an empty result; extra columns are ignored or carried along.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.staging import key_runs, saved

SHINGLE = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text in UTF-8."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle
                else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i: i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id") -> DataFrame:
    """``id, fingerprint`` per row; the fingerprint is a long with the same 64 bits."""
    docs = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fingerprint"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long")


def near_forest(found: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.uint64]]:
    """Spanning forest of the distinct fingerprints at most ``max_bits`` apart: members and their root.

    Grows one component at a time; what has joined is not compared again, so a dense group is
    done after a few passes.
    """
    trees = []
    while len(found) > 1:
        root, found = found[0], found[1:]
        edge = [root]
        while edge and len(found):
            near = np.bitwise_count(found ^ edge.pop()) <= max_bits
            if near.any():
                trees.append((found[near], root))
                edge.extend(found[near])
                found = found[~near]
    return trees


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all of ``distinct`` (``fingerprint``) within ``max_bits`` of each other."""
    lists = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in lists]
    keys = F.array(*[F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m)), F.lit(i)) for i, m in enumerate(signed)])
    index = distinct.select(F.explode(keys).alias("key"), "fingerprint")

    def run(batches):
        for table, starts, ends in key_runs(batches):
            found = table.column(1).to_numpy().view(np.uint64)
            longer = ends - starts > 1
            trees = [t for s, e in zip(starts[longer], ends[longer]) for t in near_forest(found[s:e], max_bits)]
            if trees:
                a = np.concatenate([members for members, _ in trees]).view(np.int64)
                b = np.repeat(np.array([root for _, root in trees], np.uint64), [len(m) for m, _ in trees])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b.view(np.int64))], ["a", "b"])

    return index.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id") -> DataFrame:
    """``id, fingerprint, component_id`` per row; the component's smallest id reachable over near fingerprints."""
    prints = saved(fingerprints(docs, shingle, id_col), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    rooted = saved(rooted, "rooted-fingerprints")
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(first, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each component: the one with its smallest id.

    Rows that repeat a ``doc_id`` with different texts are documents of their own, NULL ids included;
    of rows that repeat both, one stays.
    """
    same = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"),
                    F.xxhash64(F.col("text").cast("string")).alias("text"))
    near = near_duplicates(docs.select(same.alias("doc_id"), "text"), shingle, max_bits)
    kept = near.where("id <=> component_id").select(F.col("id").alias("same")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, same.alias("same")).join(kept, "same", "left_semi")
    repeated = Window.partitionBy("same").orderBy(F.lit(0))
    return rows.select("row", F.row_number().over(repeated).alias("place")).where("place = 1").select("row.*")
