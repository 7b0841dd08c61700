"""Questions from batches of documents to a table spread over the cluster, and the answers.

Some operators need one number for every word, word pair or passage of the corpus.  A row per
occurrence would shuffle many times the corpus, and a frequent word would be a hot key.  Instead,
tasks work on batches of a few megabytes of text.  A batch asks once for each distinct item, sorted
into parts by a hash; a part combines what all batches say about its items and answers each batch
in the order it asked.  So no item weighs more than one entry per batch, and what is shuffled is
packed arrays.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
BATCHES_PER_PART = 3
ROW = "part int, batch long, body array<binary>"
KIND = pa.schema([("part", pa.int32()), ("batch", pa.int64()), ("body", pa.list_(pa.binary()))])
NO_ID = np.iinfo(np.int64).max  # stands for a NULL id inside packed arrays
_CODEC = "zstd"


def squeeze(values: np.ndarray) -> bytes:
    """Non-negative integers as compressed byte planes; planes that are zero throughout take no room."""
    planes = np.ascontiguousarray(np.asarray(values, "<i8").view(np.uint8).reshape(-1, 8).T)
    used = 8 if len(values) and int(np.min(values)) < 0 else (int(np.max(values, initial=0)).bit_length() + 7) // 8
    packed = pa.compress(planes[:used].tobytes(), _CODEC, asbytes=True) if used and len(values) else b""
    return np.array([len(values), used], "<i8").tobytes() + packed


def expand(data: bytes) -> np.ndarray:
    """The integers that :func:`squeeze` packed."""
    n, used = map(int, np.frombuffer(data, "<i8", 2))
    planes = np.zeros((8, n), np.uint8)
    if used and n:
        planes[:used] = np.frombuffer(pa.decompress(data[16:], n * used, _CODEC, asbytes=True), np.uint8).reshape(used, n)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def part_count(docs: DataFrame) -> int:
    """Parts such that each handles the items of about ``BATCHES_PER_PART`` batches of text."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(1, math.ceil(size / (BATCH_BYTES * BATCHES_PER_PART)))


def text_batches(batches):
    """``(batch, ids, texts)`` with about ``BATCH_BYTES`` of text each, from Arrow batches of ``id, text``.

    The number of a batch is unique over all tasks and the same when a task is run again.
    """
    number, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0
    for batch in batches:
        for i, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            ids.append(i)
            texts.append(t or b"")
            size += len(texts[-1]) + 16
            if size >= BATCH_BYTES:
                yield number, ids, texts
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield number, ids, texts


def rows(found) -> pa.RecordBatch:
    """A record batch of ``(part, batch, body)`` tuples."""
    return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(list(zip(*found)) or [[]] * 3, KIND)],
                                      schema=KIND)


def by_part(part: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    """Positions of the items of each part that has any, in ascending order."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    return [(p, order[bounds[p]: bounds[p + 1]]) for p in range(parts) if bounds[p] < bounds[p + 1]]


def group_sums(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]
