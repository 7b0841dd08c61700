"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding.

Applying merges by rank gives every byte string exactly one encoding, and a row of tokens is that
encoding when each two neighbours are: no merge of a lower rank may reach across their border.  This
makes encoding a finite-state matter.  The machine reads bytes, follows every way to split what it has
read into such tokens and one unfinished token, and emits a token as soon as all ways that are still
open agree on it, which happens within a bounded distance.  Sets of open ways are the states of the
determinised machine; only those that the texts reach are ever built.

Text is first split by a pattern, and each match is encoded on its own.  A match that is itself a
token is that token.  Words recur, so workers remember their ids.

Decoding puts the tokens' bytes together and reads them with an incremental UTF-8 decoder, so a text
arrives in pieces of bounded size and a character that spans tokens or pieces stays whole.

Defined results: a NULL or empty text has no ids; no ids decode to an empty text, NULL ids as well;
repeated rows are encoded alike; bytes that aren't UTF-8 decode to U+FFFD; an id outside the
vocabulary is an error.  Texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' own encoder splits text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE = "".join(c for c in map(chr, range(0x3001)) if regex.match(r"\s", c))
#: White space that stands alone begins a match or is one, so a single space always separates words.
_LOOSE = re.compile(f"^$|^[{_SPACE}]|[{_SPACE}]$")
STATES = 300_000
WORDS = 500_000
DECODED_AT_ONCE = 1 << 16
TEXTS_AT_ONCE = 256
NEVER = float("inf")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of a base64 token and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Merges:
    """Which tokens may follow one another in an encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.borders = lru_cache(1 << 16)(self._borders)
        self.follows = lru_cache(1 << 18)(self._follows)

    def _borders(self, token: bytes):
        """What stands at the token's left and right end while it is merged, with the rank at which
        each part is merged away; None if merging never gives the token."""
        parts, left, right = [token[i: i + 1] for i in range(len(token))], [], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            if i == 0:
                left.append((parts[0], rank))
            if i == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return [*left, (token, NEVER)], [*right, (token, NEVER)]

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` may come after ``before`` (empty: at the start)."""
        after = self.borders(token)
        if not before or after is None:
            return after is not None
        left, right = iter(self.borders(before)[1]), iter(after[0])
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while True:
            # Of equal ranks the leftmost pair is merged first.
            if (rank := self.ranks.get(a + b, NEVER)) < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)


class Transducer:
    """Encodes byte strings; its states are built when a text first reaches them.

    A state is a set of open ways through the text read so far, ``(last token, unfinished token, ids not
    yet emitted)``.  The last way has nothing unfinished; its ids complete the encoding if the text ends
    here.  States are dictionaries from the next byte to the next state and the ids emitted, with the
    ways under ``WAYS``.  At most ``limit`` are kept; beyond that the machine starts afresh.
    """

    WAYS = -1

    def __init__(self, ranks: dict[bytes, int], limit: int = STATES):
        self.ranks, self.limit, self.merges = ranks, limit, Merges(ranks)
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self._restart()

    def _restart(self):
        self.states: dict[tuple, dict] = {}
        self.start = self._state(((b"", b"", ()),))

    def _state(self, ways: tuple) -> dict:
        found = self.states.get(ways)
        if found is None:
            found = self.states[ways] = {self.WAYS: ways}
        return found

    def _step(self, state: dict, byte: int) -> tuple[dict, tuple[int, ...]]:
        ways, letter, finished = [], bytes([byte]), None
        for last, part, ids in state[self.WAYS]:
            part += letter
            if part in self.beginnings:
                ways.append((last, part, ids))
            if finished is None and part in self.ranks and self.merges.follows(last, part):
                finished = (part, b"", (*ids, self.ranks[part]))
        ways.append(finished)
        # What all ways have in common is certain.
        sure, most = 0, min([len(ids) for _, _, ids in ways])
        while sure < most and len({ids[sure] for _, _, ids in ways}) == 1:
            sure += 1
        emitted = finished[2][:sure]
        found = state[byte] = self._state(tuple([(last, part, ids[sure:]) for last, part, ids in ways] if sure else ways)), emitted
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > self.limit:
            self._restart()
        state, ids = self.start, []
        for byte in piece:
            state, emitted = state.get(byte) or self._step(state, byte)
            if emitted:
                ids += emitted
        ids += state[self.WAYS][-1][2]
        return ids


class Encoder:
    """Token ids of whole texts.

    Remembers the ids of words with a space before them, up to ``WORDS`` of them.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.machine, self.split, self.known = Transducer(ranks), regex.compile(pattern).findall, {}

    def _ids(self, text: str) -> bytes:
        return array("i", [i for piece in self.split(text) for i in self.machine.encode(piece.encode())]).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Ids of a space and ``word``; with nothing but letters, they are one match of the pattern."""
        text = " " + word
        return array("i", self.machine.encode(text.encode())).tobytes() if word.isalpha() else self._ids(text)

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        fresh = set(words).difference(self.known)
        if _LOOSE.search(first) or any(map(_LOOSE.search, fresh)):
            return np.frombuffer(self._ids(text), np.int32)  # white space next to a space belongs with it
        if len(self.known) > WORDS:
            self.known, fresh = {}, set(words)
        for word in fresh:
            self.known[word] = self._word_ids(word)
        return np.frombuffer(b"".join([self._ids(first), *map(self.known.__getitem__, words)]), np.int32)


def decode_stream(ids: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of ids, piece by piece; unfinished characters wait for the next piece."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in ids:
        yield decoder.decode(b"".join(map(tokens.__getitem__, part.tolist())))
    yield decoder.decode(b"", final=True)


@lru_cache(2)
def _vocabulary(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return read_ranks(file.read())


@lru_cache(2)
def _encoder(path: str) -> Encoder:
    """One encoder per worker process, so that a task finds what the tasks before it learned."""
    return Encoder(_vocabulary(path))


@lru_cache(2)
def _tokens(path: str) -> dict[int, bytes]:
    return {i: token for token, i in _vocabulary(path).items()}


def _slices(batches):
    return (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE))


def _encoded(batches, ranks_path: str):
    """Batches of an id and a text, with the text's ids in its place."""
    encoder = _encoder(ranks_path)
    for part in _slices(batches):
        ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
        starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([part.column(0), ids], [part.schema.names[0], "ids"])


def _decoded(batches, ranks_path: str):
    """The batches with the text that their ids stand for."""
    tokens = _tokens(ranks_path)
    for part in _slices(batches):
        texts = []
        for ids in part.column("ids"):
            ids = ids.values.to_numpy() if ids.is_valid else ()
            texts.append("".join(decode_stream(
                (ids[i: i + DECODED_AT_ONCE] for i in range(0, len(ids), DECODED_AT_ONCE)), tokens)))
        yield part.append_column("text", pa.array(texts, pa.string()))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``id_col`` and ``ids`` (``array<int>``) per row of ``docs``; with ``decode`` also the ``text`` read back from the ids.

    ``ranks_path`` names a file of tokens and ranks that all executors can open.
    """
    rows = docs.select(id_col, F.col(text_col).cast("string"))
    result = rows.select(id_col, F.lit(None).cast("array<int>").alias("ids"), *[F.lit("").alias("text")] * decode)

    def run(batches):
        found = _encoded(batches, ranks_path)
        return _decoded(found, ranks_path) if decode else found

    return rows.mapInArrow(run, result.schema)


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their ``ids`` stand for."""
    encoded = encoded.drop("text")
    return encoded.mapInArrow(lambda batches: _decoded(batches, ranks_path), encoded.withColumn("text", F.lit("")).schema)
