"""Log-probabilities of texts under a word bigram model with Katz backoff.

A pair of words seen in training keeps its relative frequency, discounted by Good-Turing if it was
seen up to ``DISCOUNTED`` times.  What the discounts free goes to the words never seen after that
context, in proportion to their single-word probabilities, so that the probabilities after any
context sum to 1 exactly.  Single words are discounted in the same way, and what that frees is the
probability of an unknown word.  Each text ends with an end token, and its first word follows a start
context.

The counts lie in tables partitioned by a hash of the word or pair; batches of texts ask them for
what they need (see ``batches``).  A context that holds more than a share of a part is spread over
several parts by its next words, and its sums are added up again.  All pairs of all training texts
count: nothing is pruned.

Defined results: a NULL text counts as empty and consists of its end token; where no count is low
enough to be discounted, one extra occurrence is set aside for the unseen; without training texts
every word is unknown and every score 0; repeated rows each count and are each scored; an empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import NO_ID, ROW, by_part, expand, group_sums, part_count, rows, squeeze, text_batches
from riskloom.llm.staging import saved

DISCOUNTED = 5
END = b""
RESULT = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
RESULT_DDL = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing factor for items seen r times, at position r; ``seen[r]`` items were seen r times.

    The counts of counts are smoothed by a line through their logarithms, each weighted by its size, as
    groups of copied texts raise single ones.  Where they don't fall faster than 1/r, as in a handful of
    texts, they are taken to fall by Zipf's law, as 1/r^2.  So every factor lies between 0 and 1.
    """
    r = np.arange(1, DISCOUNTED + 2)
    n, slope = seen[r].astype(float), -2.0
    if np.count_nonzero(n) > 1:
        x, y = np.log(r), np.log(np.maximum(n, 1))
        x = x - np.average(x, weights=n)
        fitted = (n * x * y).sum() / (n * x * x).sum()
        slope = fitted if fitted < -1 else slope
    r, high = r[:-1], (DISCOUNTED + 1) ** (slope + 1)
    return np.r_[1.0, (((r + 1) / r) ** (slope + 1) - high) / (1 - high)]


def histogram(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)


def discounted(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factor[np.minimum(counts, DISCOUNTED)], 1.0)


class Words:
    """Totals of the single words, and their probabilities."""

    def __init__(self, tokens: int, distinct: int, documents: int, seen: np.ndarray):
        self.tokens, self.distinct, self.documents = tokens, distinct, documents
        self.factor = discounts(seen)
        freed = float((np.arange(DISCOUNTED + 1) * seen[:-1] * (1 - self.factor)).sum())
        self.total = tokens + (freed == 0)
        self.unknown = (freed or 1.0) / self.total

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.factor) / self.total, self.unknown)


class Batch:
    """The tokens of a batch as positions in its own word list, which is sorted by part."""

    def __init__(self, body: list[bytes]):
        self.ids, self.held = np.frombuffer(body[0], np.int64), np.frombuffer(body[1], np.uint8)
        self.sizes, self.tokens, self.words = (expand(b) for b in body[2:])
        self.first = np.r_[0, np.cumsum(self.sizes)[:-1]].astype(np.int64)

    def answers(self, replies: dict[int, list[bytes]], words: Words, parts: int) -> None:
        """Take in what the parts know about the batch's words, and find its distinct pairs."""
        found = [replies[p] for p in np.flatnonzero(self.words)]
        start = int(self.words.sum())
        # the start context is one more word, met once per training text
        self.name = np.r_[np.concatenate([expand(f[0]) for f in found]) + 1, 0]
        self.count = np.r_[np.concatenate([expand(f[1]) for f in found]), words.documents]
        before = np.r_[start, self.tokens[:-1]]
        before[self.first] = start
        pair, self.pair_of = np.unique(before * (start + 1) + self.tokens, return_inverse=True)
        self.before, self.after = pair // (start + 1), pair % (start + 1)
        train = np.repeat(self.held == 0, self.sizes)
        self.trained = np.bincount(self.pair_of[train], minlength=len(pair))
        # contexts that fill more than a quarter of a part are spread over several
        self.spread = 1 + self.count * 4 * parts // max(1, words.tokens)

    def questions(self, parts: int):
        """Per part: the pairs asked of it, and the contexts whose sums are asked of it."""
        known = np.flatnonzero((self.count[self.before] > 0) & (self.count[self.after] > 0))
        known = known[np.lexsort((self.name[self.after[known]], self.name[self.before[known]]))]
        v = self.before[known]
        pairs = dict(by_part(_place(self.name[v], self.name[self.after[known]] % self.spread[v], parts), parts))
        context = np.unique(self.before)
        context = context[self.count[context] > 0]
        context = np.repeat(context, self.spread[context])
        turn = np.arange(len(context)) - np.searchsorted(context, context)
        sums = dict(by_part(_place(self.name[context], turn, parts), parts))
        none = np.empty(0, np.int64)
        for p in sorted(pairs.keys() | sums.keys()):
            asked = np.unique(context[sums.get(p, none)])
            yield p, known[pairs.get(p, none)], asked[np.argsort(self.name[asked])]


def _place(name: np.ndarray, turn: np.ndarray, parts: int) -> np.ndarray:
    mixed = (name.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (turn.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)).astype(np.int64) % parts


def _encode(number: int, ids, held, texts: list[bytes], parts: int):
    """The batch itself (part -1) and, for each part, its words' hashes and counts in training texts."""
    texts = [t.lower().split() + [END] for t in texts]
    listed = list(set().union(*texts))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, listed), np.uint64, len(listed))
    part = (hashes >> np.uint64(33)).astype(np.int64) % parts
    order = np.lexsort((hashes, part))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    at = dict(zip(listed, place.tolist()))
    sizes = np.array([len(t) for t in texts])
    tokens = np.fromiter((at[w] for t in texts for w in t), np.int64, sizes.sum())
    trained = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(order))
    yield -1, number, [np.array(ids, np.int64).tobytes(), held.astype(np.uint8).tobytes(), squeeze(sizes),
                       squeeze(tokens), squeeze(np.bincount(part, minlength=parts))]
    for p, own in by_part(part[order], parts):
        yield p, number, [hashes[order][own].tobytes(), squeeze(trained[own])]


def _word_answers(table: pa.Table, parts: int) -> pa.Table:
    """Names and training counts of each batch's words; frequent words get small names.

    One row for no batch (-1) holds the part's tokens, distinct words, end tokens and counts of counts.
    """
    part, bodies = table.column("part")[0].as_py(), table.column("body").to_pylist()
    hashes = [np.frombuffer(b[0], np.uint64) for b in bodies]
    found, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    count = np.zeros(len(found), np.int64)
    np.add.at(count, inverse, np.concatenate([expand(b[1]) for b in bodies]))
    name = np.empty(len(found), np.int64)
    name[np.argsort(-count, kind="stable")] = np.arange(len(found)) * parts + part
    own = np.split(inverse, np.cumsum([len(h) for h in hashes])[:-1])
    ends = count[found == np.uint64(xxhash.xxh64_intdigest(END))].sum()
    total = np.r_[count.sum(), (count > 0).sum(), ends, histogram(count)]
    return pa.Table.from_batches([rows([(part, -1, [squeeze(total)])] + [
        (part, b, [squeeze(name[i]), squeeze(count[i])]) for b, i in zip(table.column("batch").to_pylist(), own)])])


def _pair_answers(table: pa.Table, words: Words) -> pa.Table:
    """Training counts of the pairs each batch asks for, and its contexts' sums over the words seen after them.

    The sums are how many of those words were seen once, twice, ... and their total single-word
    probability.  One row for no batch (-1) holds the part's counts of counts.
    """
    part, bodies = table.column("part")[0].as_py(), table.column("body").to_pylist()
    asked = [[expand(x) for x in b] for b in bodies]
    before = np.concatenate([np.cumsum(a[0]) for a in asked])
    after, single, trained = (np.concatenate([a[i] for a in asked]) for i in (1, 2, 3))
    order = np.lexsort((after, before))
    new = np.flatnonzero(np.r_[True, (np.diff(before[order]) != 0) | (np.diff(after[order]) != 0)][:len(order)])
    count = group_sums(new, trained[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(order)]))
    seen = count > 0
    context, once = np.unique(before[order][new][seen], return_index=True)
    by_count = [group_sums(once, (count[seen] == r).astype(np.int64)) for r in range(1, DISCOUNTED + 1)]
    mass = group_sums(once, words.probability(single[order][new][seen]))
    context, mass = np.r_[context, -1], np.r_[mass, 0.0].astype("<f4")
    by_count = [np.r_[c, 0] for c in by_count]
    out, at = [(part, -1, [squeeze(histogram(count[seen]))])], 0
    for b, a in zip(table.column("batch").to_pylist(), asked):
        own, wanted = group[at: at + len(a[0])], np.cumsum(a[4])
        at += len(a[0])
        i = np.searchsorted(context[:-1], wanted)
        i = np.where(context[i] == wanted, i, len(context) - 1)
        out.append((part, b, [squeeze(count[own]), *(squeeze(c[i]) for c in by_count), squeeze(mass[i].view("<i4"))]))
    return pa.Table.from_batches([rows(out)])


def _scores(batch: Batch, parts: int, words: Words, pairs: np.ndarray, replies: dict[int, list[bytes]]) -> pa.Table:
    count = np.zeros(len(batch.before), np.int64)
    sums = np.zeros((len(batch.name), DISCOUNTED + 1))
    for p, own, context in batch.questions(parts):
        found = [expand(b) for b in replies[p]]
        count[own] = found[0]
        sums[context, :-1] += np.stack(found[1:-1], 1)
        sums[context, -1] += found[-1].astype("<i4").view("<f4")
    freed = (sums[:, :-1] * np.arange(1, DISCOUNTED + 1) * (1 - pairs[1:])).sum(1)
    extra = freed == 0
    total = batch.count + extra
    backoff = np.where(batch.count > 0, (freed + extra) / total / np.maximum(1 - sums[:, -1], words.unknown), 1.0)
    single = words.probability(batch.count[batch.after])
    chance = np.where(count > 0, discounted(count, pairs) / total[batch.before], backoff[batch.before] * single)
    known = batch.count[batch.tokens]
    base = np.log10((known + 0.5) / (words.tokens + 0.5 * (words.distinct + 1)))
    columns = [batch.ids, batch.held.astype(bool), batch.sizes, np.add.reduceat((known > 0).astype(np.int64), batch.first),
               np.full(len(batch.ids), words.tokens), np.add.reduceat(base, batch.first),
               np.add.reduceat(np.log10(chance)[batch.pair_of], batch.first)]
    columns[0] = pa.array(batch.ids, mask=batch.ids == NO_ID)
    return pa.Table.from_arrays([pa.array(c, k.type) for c, k in zip(columns, RESULT)], schema=RESULT)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id, text``) where ``held_out`` is false; score all of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: the scores are
    log10-probabilities under add-half single-word frequencies and under the model.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held"))
    parts = part_count(docs)

    def encode(batches):
        marked = (pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([b.column(0), b.column(2)], ["id", "held"]),
                                              b.column(1)], ["id", "text"]) for b in batches)
        for number, ids, texts in text_batches(marked):
            held = np.array([i["held"] for i in ids])
            yield rows(list(_encode(number, [NO_ID if i["id"] is None else i["id"] for i in ids], held, texts, parts)))

    def total(answers):
        """Sum of the parts' totals: a dozen numbers from each."""
        found = [expand(r["body"][0]) for r in answers.where("batch = -1").select("body").collect()]
        return np.sum(found, 0, dtype=np.int64) if found else np.zeros(DISCOUNTED + 5, np.int64)

    encoded = saved(docs.mapInArrow(encode, ROW), "encoded-texts")
    texts = encoded.where("part = -1").groupBy("batch")
    word_answers = saved(encoded.where("part >= 0").groupBy("part").applyInArrow(
        lambda t: _word_answers(t, parts), ROW), "word-counts")
    tokens, distinct, ends, *seen = total(word_answers)
    words = Words(int(tokens), int(distinct), int(ends), np.array(seen))

    def opened(text, replies, kind) -> Batch:
        batch = Batch(text.column("body")[0].as_py())
        batch.answers(_by_kind(replies, kind), words, parts)
        return batch

    def ask(text, replies):
        batch, out = opened(text, replies, 0), []
        for p, own, context in batch.questions(parts):
            before, after = batch.before[own], batch.after[own]
            out.append((p, text.column("batch")[0].as_py(), [
                squeeze(np.diff(batch.name[before], prepend=0)), squeeze(batch.name[after]), squeeze(batch.count[after]),
                squeeze(batch.trained[own]), squeeze(np.diff(batch.name[context], prepend=0))]))
        return pa.Table.from_batches([rows(out)])

    word_answers = word_answers.where("batch >= 0").withColumn("kind", F.lit(0))
    pair_answers = saved(texts.cogroup(word_answers.groupBy("batch")).applyInArrow(ask, ROW).groupBy("part").applyInArrow(
        lambda t: _pair_answers(t, words), ROW), "pair-counts")
    pairs = discounts(total(pair_answers)[:DISCOUNTED + 2])

    def finish(text, replies):
        return _scores(opened(text, replies, 0), parts, words, pairs, _by_kind(replies, 1))

    replies = word_answers.union(pair_answers.where("batch >= 0").withColumn("kind", F.lit(1)))
    return texts.cogroup(replies.groupBy("batch")).applyInArrow(finish, RESULT_DDL)


def _by_kind(replies: pa.Table, kind: int) -> dict[int, list[bytes]]:
    return {p: b for p, b, k in zip(*(replies.column(c).to_pylist() for c in ("part", "body", "kind"))) if k == kind}
