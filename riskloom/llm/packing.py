"""Packing tokenised documents into training sequences by minimum bin slack.

Every document is tokenised whole and closed with an end id.  Whole windows of ``capacity`` ids are
sequences of their own; the remainders are combined.  For each sequence the longest remainder is
placed first, and a subset-sum over the lengths still in the pool, kept as the bits of one integer,
finds the multiset that fills the rest closest to capacity; walking back through the bitsets gives
how many remainders of each length it uses.  Where no multiset fills it exactly, one more remainder
is cut.  The last remainders of a task, shorter than a sequence together, are cut into sequences
whose lengths are powers of two, which need no padding.

Each task packs the rows it reads, so nothing is shuffled and a task that is run again gives the
same sequences.  The pool holds a bounded number of remainders.

Defined results: a NULL text counts as empty and gives the end id alone; repeated rows are packed
each on its own; an empty table gives no sequence; extra columns are ignored.
"""

from __future__ import annotations

import os
import string
from bisect import bisect_right, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 2048
END_ID = 1
POOL = 4096
WORD_CACHE = 1_000_000
WORDS_PER_CALL = 256
MARKS = string.punctuation.encode()
WORD_END = "</w>"  # closes the last token of a word in the vocabulary
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit bytes.

    The tokenizer lower-cases, drops white space and never joins across it, so a text's ids are
    those of its words in a row.  Most words recur, so their ids are remembered; the memory starts
    afresh when it holds ``WORD_CACHE`` words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII letters need no normalising and no search for word borders.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        texts = [t.split() for t in texts]
        if len(self.known) > WORD_CACHE:
            self.known = {}
        fresh = set().union(*texts).difference(self.known)
        marked = []
        for word in [w for w in fresh if w[-1] in MARKS]:
            head = word.rstrip(MARKS)
            if head.isalpha() or head.decode().lower().isalpha():  # the marks after a word of letters are a word of their own
                marked.append((word, head, word[len(head):]))
        fresh.difference_update([word for word, _, _ in marked])
        for _, head, marks in marked:
            fresh.add(head)
            fresh.add(marks)
        self._learn(fresh.difference(self.known))
        known = self.known
        known.update([(word, known[head] + known[marks]) for word, head, marks in marked])
        return [b"".join(map(known.__getitem__, words)) for words in texts]

    def _learn(self, fresh: set[bytes]) -> None:
        """Encode words of letters only many at a time: each ends at the one id that closes a word."""
        ascii_letters = [w for w in fresh if w.isalpha()]
        fresh = fresh.difference(ascii_letters)
        letters = [w for w in fresh if w.decode().isalpha()]
        other = list(fresh.difference(letters))
        for tokenizer, words, lower in ((self.letters, ascii_letters, bytes.lower), (self.tokenizer, letters, bytes)):
            groups = [words[i: i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
            for group, ids in zip(groups, _ids(tokenizer, [lower(b" ".join(g)) for g in groups])):
                ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
                if len(ends) == len(group):
                    self.known.update(zip(group, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
                else:  # some letters are split up when lower-cased
                    other += group
        self.known.update(zip(other, (x.tobytes() for x in _ids(self.tokenizer, other))))


def _ids(tokenizer, texts: list[bytes]) -> list[np.ndarray]:
    found = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
    return [np.array(x.ids, "<u4") for x in found]


@lru_cache(1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that a task finds the words of the tasks before it."""
    return WordTokenizer(path)


def best_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as closely as possible.

    ``counts`` says how many there are of each of the ascending ``lengths``.
    """
    reach, steps, mask = 1, [], (2 << room) - 1
    for i in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[i]
        left, part = min(counts[length], room // length), 1
        while left:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << length * part & mask
            left, part = left - part, part * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            used[length] += part
            total -= length * part
    return dict(used)


class Packer:
    """Turns documents' ids into placed pieces ``(doc_id, start, ids, doc_tokens, sequence, offset)``."""

    def __init__(self, capacity: int = CAPACITY, first_sequence: int = 0):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool, self.counts, self.size, self.tokens = defaultdict(list), defaultdict(int), 0, 0
        self.lengths: list[int] = []  # those in the pool, ascending

    def add(self, doc_id, ids: bytes):
        n, cut = len(ids) // 4, len(ids) // 4 // self.capacity * self.capacity
        for start in range(0, cut, self.capacity):
            yield from self._place([(doc_id, start, ids[4 * start: 4 * (start + self.capacity)], n)])
        if cut < n:
            self._put((doc_id, cut, ids[4 * cut:], n))

    def pack(self, keep: int = 0):
        """Fill sequences while more than ``keep`` remainders wait; with 0, place them all."""
        while self.size > keep and self.tokens >= self.capacity:
            pieces = [self._take(self.lengths[-1])]
            room = self.capacity - len(pieces[0][2]) // 4
            for length, n in best_fill(self.counts, self.lengths, room).items():
                pieces += [self._take(length) for _ in range(n)]
                room -= length * n
            yield from self._place(pieces + self._cut(room))
        if not keep:
            while self.tokens:
                yield from self._place(self._cut(1 << self.tokens.bit_length() - 1))

    def _put(self, piece):
        length = len(piece[2]) // 4
        if not self.counts[length]:
            insort(self.lengths, length)
        self.pool[length].append(piece)
        self.counts[length] += 1
        self.size, self.tokens = self.size + 1, self.tokens + length

    def _take(self, length: int):
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths.remove(length)
        self.size, self.tokens = self.size - 1, self.tokens - length
        return self.pool[length].pop()

    def _cut(self, room: int) -> list:
        """Pieces of exactly ``room`` ids together; the last one is cut and its rest put back."""
        pieces = []
        while room:
            doc_id, start, ids, n = self._take(self.lengths[-1])
            pieces.append((doc_id, start, ids[:4 * room], n))
            if len(ids) > 4 * room:
                self._put((doc_id, start + room, ids[4 * room:], n))
            room -= len(pieces[-1][2]) // 4
        return pieces

    def _place(self, pieces):
        offset = 0
        for doc_id, start, ids, n in pieces:
            yield doc_id, start, ids, n, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit token ids, ``start`` counts the document's ids before
    the piece and ``offset`` the sequence's.  ``capacity`` must be a power of two.
    """
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        tokenizer = worker_tokenizer(tokenizer_path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def rows(pieces):
            columns = list(zip(*pieces))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], schema=kinds)

        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
                ids = tokenizer.encode(texts)
                pieces = [p for doc_id, x in zip(part.column(0).to_pylist(), ids) for p in packer.add(doc_id, x + end)]
                pieces.extend(packer.pack(POOL))
                yield from rows(pieces)
        yield from rows(list(packer.pack()))

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, PIECES)
