"""Spelling variants: words one edit apart, each led back to the form it most likely stands for.

Two words are near when one inserted, deleted or replaced code point turns one into the other, which
is so exactly if their common prefix and common suffix together reach the longer one's length minus
one.  The test runs on dense tiles: words as rows of padded code-point matrices, one aligned left and
one aligned right, compared block against block.

Only words that can be near share a tile.  The longer word's positions are cut into ``PARTS`` parts; an
edit falls into one of them and leaves the rest of both words equal, so words meet by that rest.  A
pair that could meet under several parts counts under the one its common prefix ends in.  A rest
shared by more than ``BLOCK`` words is compared block pair by block pair in separate tasks.

A word's form is its near word with the most occurrences (ties: the first in code-point order) if that
has at least ``ratio`` times its own; following forms to the end gives the root.

Defined results: NULL and empty texts have no words; words shorter or rarer than asked for are left
out everywhere; repeated documents count each time; an empty table gives no rows; other columns of
the documents are ignored.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import key_runs, saved

LETTERS = "[A-Za-z\xc0-\xff]+"
PARTS = 4
BLOCK = 1024
TILE = 32
CELLS = 1 << 22  # code points compared at once
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2,
                pattern: str = LETTERS) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, A-Z lower-cased."""
    def count(batches):
        find = re.compile(pattern).findall
        for batch in batches:
            found = Counter()
            for text in batch.column(0).to_pylist():
                found.update(find(text or ""))
            words = Counter()
            for word, n in found.items():
                if len(word) >= least_length:
                    words[word.translate(_LOWER)] += n
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                             ["word", "n"])

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _aligned(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, one word a row, aligned left and aligned right and padded with 0."""
    sizes = np.fromiter(map(len, words), int, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    row = np.repeat(np.arange(len(words)), sizes)
    column = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.zeros((-(-len(words) // TILE) * TILE, sizes.max() + 1), "<u4")
    right = np.zeros_like(left)
    left[row, column] = codes
    right[row, sizes[row] - 1 - column] = codes
    return left, right


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of each tile of ``a`` with each row of the same tile of ``b``."""
    unlike = a[:, :, None] != b[:, None]
    unlike[..., -1] = True
    return unlike.argmax(-1)


def near_pairs(cell: np.ndarray, length: np.ndarray, part: np.ndarray, side: np.ndarray, words: list[str]):
    """Positions ``a, b`` of near words among rows sorted by ``cell``.

    Within a cell the longer word of a pair has ``length`` code points and the edit lies in ``part``.
    Rows of one cell with an equal ``side`` other than 0 are compared elsewhere.
    """
    n, found, apart = len(words), [(np.zeros(0, int),) * 2], 0
    left, right = _aligned(words)
    tiles = np.arange(0, n, TILE)
    ends = cell[np.minimum(tiles + TILE, n) - 1]
    at_once = max(1, CELLS // (TILE * TILE * left.shape[1]))
    while apart < len(tiles):
        # A later tile shares a cell with this one only if it begins with the cell this one ends with.
        first = np.flatnonzero(cell[tiles[apart:]] == ends[:len(tiles) - apart]) if apart else np.arange(len(tiles))
        for i in range(0, len(first), at_once):
            a = tiles[first[i: i + at_once], None] + np.arange(TILE)
            b = a + apart * TILE
            prefix = _common(left[a], left[b])
            tile, p, q = np.nonzero(prefix + _common(right[a], right[b]) >= length[np.minimum(a, n - 1)][:, :, None] - 1)
            p, q, prefix = a[tile, p], b[tile, q], prefix[tile, p, q]
            real = (p < q) & (q < n)
            p, q, prefix = p[real], q[real], prefix[real]
            own = ((cell[p] == cell[q]) & ((side[p] != side[q]) | (side[p] == 0))
                   & (((prefix + 1) * PARTS - 1) // length[p] == part[p]))
            found.append((p[own], q[own]))
        if not len(first):
            break
        apart += 1
    return tuple(np.concatenate(c) for c in zip(*found))


def _compare(batches):
    """Per cell and word: the number of near words, and the one with the most occurrences."""
    for table, _, _ in key_runs(batches):
        cell = table.column(0).to_numpy()
        shared = np.r_[False, cell[1:] == cell[:-1]]
        shared |= np.r_[shared[1:], False]
        if not shared.any():
            continue
        table = table.filter(pa.array(shared))
        cell, length, part, side, n = (table.column(i).to_numpy() for i in range(5))
        words = table.column(5).to_pylist()
        a, b = near_pairs(cell, length, part, side, words)
        if not len(a):
            continue
        a, b = np.r_[a, b], np.r_[b, a]
        order = np.lexsort((np.array(words)[b], -n[b], a))
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        column = table.column(5).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [column.take(pa.array(a[starts])), pa.array(np.diff(np.r_[starts, len(a)])),
             pa.array(n[b[starts]]), column.take(pa.array(b[starts]))], ["word", "near", "near_n", "near_word"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_word, near_n`` for each of ``words`` (distinct ``word``, and ``n``) with a near word.

    ``near_word`` is the near word with the largest ``n``.
    """
    size = F.char_length("word")
    keys = []
    for longer in (size, size + 1):
        for part in range(PARTS):
            before, rest = F.floor(longer * part / PARTS).cast("int"), (longer - F.floor(longer * (part + 1) / PARTS)).cast("int")
            key = F.xxhash64(longer, F.lit(part), F.left("word", before), F.right("word", rest))
            keys.append(F.struct(key.alias("key"), longer.alias("length"), F.lit(part).alias("part")))
    listed = words.select("word", "n", F.inline(F.array(*keys)))
    large = (listed.groupBy("key").count().where(F.col("count") > BLOCK)
             .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.coalesce(F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"), F.lit(0))
    dealt = listed.join(large, "key", "left").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    dealt = dealt.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                         "length", "part", side.alias("side"), "n", "word")
    found = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _compare, "word string, near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(words: DataFrame, ratio: float = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` per row of ``words`` (distinct ``word``, and ``n``).

    ``ratio`` must be above 1, so that forms never lead in a circle.
    """
    words = saved(words.select("word", "n"), "words")
    known = F.col("near_n") >= F.col("n") * ratio
    found = saved(words.join(near_words(words), "word", "left").select(
        "word", F.when(known, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("near_n")).alias("form_n")), "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
