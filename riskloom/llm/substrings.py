"""Removing passages that repeat word for word across documents.

A passage counts as repeated when a window of ``WINDOW`` words also starts in a document with a
smaller id.  Any such window holds a whole block of 7 words from the other document's fixed,
non-overlapping blocks.  So those blocks are the anchors of an index, and every rolling 7-word window
of every document probes it.  Hits are then extended: all 13-word windows around a hit are compared
by a 128-bit hash, and adjoining windows that repeat merge into maximal exact repeats.

Both comparisons are questions of text batches to a partitioned index (see ``batches``), so a passage
shared by very many documents is no hot key, and no pair of documents is ever listed.  The index
takes short keys: a false hit costs a comparison, never a wrong removal.

Defined results: a NULL or empty text has no words; a document shorter than a window keeps everything;
rows that repeat an id never remove each other's words; a NULL id counts as larger than any other; an
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import NO_ID, ROW, by_part, expand, part_count, rows, squeeze, text_batches
from riskloom.llm.staging import saved

WINDOW = 13
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                    ("kept_text", pa.binary()), ("repeats", pa.list_(pa.list_(pa.int64())))])
RESULT_DDL = "doc_id long, n_words long, n_removed long, kept_text binary, repeats array<array<long>>"


def rolling(words: np.ndarray, n: int, factor: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total, factor = np.zeros(len(words) - n + 1, np.uint64), np.uint64(factor)
    for j in range(n):
        total = (total ^ words[j: len(words) - n + 1 + j]) * factor
        total ^= total >> np.uint64(32)
    return total


class Batch:
    """The words of a batch of documents, and the windows that repeat among them."""

    def __init__(self, ids, texts: list[bytes], window: int):
        self.ids = np.array([NO_ID if i is None else i for i in ids], np.int64)
        self.words, self.window, self.block = [t.split() for t in texts], window, (window + 1) // 2
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.first = np.r_[0, np.cumsum(self.sizes)].astype(np.int64)
        known = {w: xxhash.xxh64_intdigest(w) for w in set().union(*self.words)}
        self.hashes = np.fromiter((known[w] for words in self.words for w in words), np.uint64, self.first[-1])
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)

    def starts(self, n: int) -> np.ndarray:
        """Where a window of ``n`` words lies within one document."""
        at = np.arange(max(0, len(self.doc) - n + 1))
        return at[self.doc[at] == self.doc[at + n - 1]]

    def probes(self):
        """Distinct keys of all block-sized windows; which are anchors, and which lie in several documents."""
        at = self.starts(self.block)
        key, inverse = np.unique(rolling(self.hashes, self.block, FACTORS[0])[at], return_inverse=True)
        anchor, low, high = np.zeros(len(key), bool), np.full(len(key), len(self.ids)), np.zeros(len(key), int)
        anchor[inverse[(at - self.first[self.doc[at]]) % self.block == 0]] = True
        np.minimum.at(low, inverse, self.doc[at])
        np.maximum.at(high, inverse, self.doc[at])
        return at, inverse, key, anchor, low < high

    def around(self, hits: np.ndarray):
        """Windows that hold a hit: positions, distinct 128-bit hashes, and the smallest id of each."""
        marks = np.zeros(len(self.doc) + 1, np.int64)
        marks[hits + 1] = 1
        marks, at = np.cumsum(marks), self.starts(self.window)
        at = at[marks[at + self.window - self.block + 1] > marks[at]]
        pairs = np.stack([rolling(self.hashes, self.window, f)[at] for f in FACTORS], 1)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        new = np.r_[True, (pairs[order][1:] != pairs[order][:-1]).any(1)][:len(at)]
        inverse = np.empty(len(at), np.int64)
        inverse[order] = np.cumsum(new) - 1
        least = np.full(int(new.sum()), NO_ID)
        np.minimum.at(least, inverse, self.ids[self.doc[at]])
        return at, inverse, pairs[order][new], least


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) % parts


def _probe_rows(number: int, batch: Batch, parts: int):
    _, _, key, anchor, several = batch.probes()
    for p, own in by_part(_part(key, parts), parts):
        short = np.sort(key[own] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(key[own] & np.uint64(0xFFFFFFFF), kind="stable")
        yield p, number, [squeeze(np.diff(short, prepend=0)), _bits(anchor[own][order]), _bits(several[own][order])]


def _shared_blocks(table: pa.Table) -> pa.Table:
    """For each batch, which of its keys are an anchor somewhere and lie in more than one document."""
    bodies = table.column("body").to_pylist()
    keys = [np.cumsum(expand(b[0])) for b in bodies]
    sizes = [len(k) for k in keys]
    anchor, several = (np.concatenate([_flags(b[i], n) for b, n in zip(bodies, sizes)]) for i in (1, 2))
    found, inverse, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    hit, shared = np.zeros(len(found), bool), count > 1
    hit[inverse[anchor]] = True
    shared[inverse[several]] = True
    hits = np.split((hit & shared)[inverse], np.cumsum(sizes)[:-1])
    return _answers(table, hits)


def _answers(table: pa.Table, flags) -> pa.Table:
    return pa.Table.from_batches([rows([(p, b, [_bits(f)]) for p, b, f in zip(
        table.column("part").to_pylist(), table.column("batch").to_pylist(), flags)])])


def _hits(batch: Batch, parts: int, answers: dict[int, bytes]) -> np.ndarray:
    at, inverse, key, _, _ = batch.probes()
    hit = np.zeros(len(key), bool)
    for p, own in by_part(_part(key, parts), parts):
        order = np.argsort(key[own] & np.uint64(0xFFFFFFFF), kind="stable")
        hit[own[order]] = _flags(answers[p], len(own))
    return at[hit[inverse]]


def _window_rows(number: int, batch: Batch, parts: int, answers: dict[int, bytes]):
    _, _, pairs, least = batch.around(_hits(batch, parts, answers))
    for p, own in by_part(_part(pairs[:, 0], parts), parts):
        yield p, number, [pairs[own].tobytes(), squeeze(least[own])]


def _earlier_windows(table: pa.Table) -> pa.Table:
    """For each batch, which of its windows also start in a document with a smaller id than all of its own."""
    bodies = table.column("body").to_pylist()
    pairs = np.concatenate([np.frombuffer(b[0], np.uint64).reshape(-1, 2) for b in bodies])
    least = [expand(b[1]) for b in bodies]
    own, order = np.concatenate(least), np.lexsort((pairs[:, 1], pairs[:, 0]))
    new = np.r_[True, (pairs[order][1:] != pairs[order][:-1]).any(1)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(own[order], np.flatnonzero(new))
    return _answers(table, np.split(first[group] < own, np.cumsum([len(x) for x in least])[:-1]))


def _without_repeats(batch: Batch, parts: int, blocks: dict[int, bytes], windows: dict[int, bytes]) -> pa.Table:
    at, inverse, pairs, least = batch.around(_hits(batch, parts, blocks))
    earlier = np.zeros(len(pairs), bool)
    for p, own in by_part(_part(pairs[:, 0], parts), parts):
        earlier[own] = _flags(windows[p], len(own))
    at = at[earlier[inverse] | (least[inverse] < batch.ids[batch.doc[at]])]
    cover = np.zeros(len(batch.doc) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + batch.window, -1)
    gone = np.cumsum(cover)[:-1] > 0
    out = []
    for i, (words, start) in enumerate(zip(batch.words, batch.first)):
        own = gone[start: start + len(words)]
        edges = np.flatnonzero(np.diff(np.r_[False, own, False])).reshape(-1, 2)
        kept = b" ".join([w for w, g in zip(words, own) if not g] if len(edges) else words)
        out.append((None if batch.ids[i] == NO_ID else int(batch.ids[i]), len(words), int(own.sum()), kept, edges.tolist()))
    return pa.Table.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*out), RESULT)], schema=RESULT)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text, repeats`` per row of ``docs`` (``doc_id, text``).

    ``kept_text`` joins the kept words by one space, in UTF-8; ``repeats`` lists the removed passages
    as first word and the word after the last.
    """
    docs = docs.selectExpr("cast(doc_id as long) id", "cast(text as string) text")
    parts = part_count(docs)

    def pack(batches):
        for number, ids, texts in text_batches(batches):
            ids = np.array([NO_ID if i is None else i for i in ids], np.int64)
            sizes = squeeze(np.array([len(t) for t in texts]))
            yield rows([(0, number, [ids.tobytes(), sizes, pa.compress(b"".join(texts), "zstd", asbytes=True)])])

    def unpack(table) -> Batch:
        ids, sizes, text = table.column("body")[0].as_py()
        ends = np.cumsum(expand(sizes))
        text = pa.decompress(text, int(ends[-1]), "zstd", asbytes=True) if ends[-1] else b""
        return Batch(np.frombuffer(ids, np.int64), [text[a:b] for a, b in zip(np.r_[0, ends[:-1]], ends)], window)

    def answers(table, kind=None):
        return {p: b[0] for p, b, k in zip(*(table.column(c).to_pylist() for c in ("part", "body", "kind")))
                if k == kind}

    def probe(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                yield rows(list(_probe_rows(one.column(1)[0].as_py(), unpack(pa.Table.from_batches([one])), parts)))

    def look_around(texts, replies):
        found = _window_rows(texts.column("batch")[0].as_py(), unpack(texts), parts, answers(replies, 0))
        return pa.Table.from_batches([rows(list(found))])

    def finish(texts, replies):
        return _without_repeats(unpack(texts), parts, answers(replies, 0), answers(replies, 1))

    texts = saved(docs.mapInArrow(pack, ROW), "texts")
    shared = saved(texts.mapInArrow(probe, ROW).groupBy("part").applyInArrow(_shared_blocks, ROW), "shared-blocks")
    shared = shared.withColumn("kind", F.lit(0))
    windows = texts.groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(look_around, ROW)
    earlier = saved(windows.groupBy("part").applyInArrow(_earlier_windows, ROW), "earlier-windows")
    replies = shared.union(earlier.withColumn("kind", F.lit(1)))
    return texts.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(finish, RESULT_DDL)
