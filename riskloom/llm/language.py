"""Language identification of texts that may mix languages.

Each language has a table of byte-trigram probabilities, counted over all labelled texts.  A word's
likelihood under a language is the product of its trigrams', word ends included.  Expectation-
maximisation over a document's words then estimates in what proportions it mixes the languages.
This is done for the best one, two, ... up to all languages; the set with the highest likelihood after
a penalty per language is the document's.  A document's search ends early once no larger set can win.

Defined results: a text that is NULL or has no letter is ``und`` with score 0; without labelled
texts every text is ``und``; ties go to the language first in code-point order; repeated rows are
judged alike; an empty table gives an empty result; extra columns are carried along untouched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ROUNDS = 12
BUCKETS = 1 << 16
WORDS_AT_ONCE = 1 << 15
LETTERS = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def letter_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(LETTERS).split()


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' trigrams, and where each word's begin; a word of n bytes has n trigrams."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    code = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761) >> np.uint32(16)
    inside = text[1:-1] != 32
    return code[inside], np.r_[0, np.cumsum([len(w) for w in words])[:-1]].astype(int)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability per trigram bucket, from rows of ``text, lang``."""
    def count(batches):
        found = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = letter_words(text)
                for i in range(0, len(words), WORDS_AT_ONCE):
                    found[lang] += np.bincount(trigrams(words[i: i + WORDS_AT_ONCE])[0], minlength=BUCKETS)
        for lang, counts in found.items():
            own = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own.astype(np.int32)),
                                              pa.array(counts[own])], ["lang", "bucket", "n"])

    rows = (labelled.where("lang is not null").selectExpr("cast(text as string) text", "cast(lang as string) lang")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    return languages, np.log(counts / counts.sum(0)).astype(np.float32)


def mixture(likelihood: np.ndarray, allowed: np.ndarray, first: np.ndarray, sizes: np.ndarray):
    """Proportions and log-likelihood of each document's words under its ``allowed`` languages.

    ``likelihood`` has a row per word; a document's words begin at ``first`` and number ``sizes``.
    """
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(share, sizes, 0)
        total = joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint / np.maximum(total, 1e-300), first) / sizes[:, None]
    total = (likelihood * np.repeat(share, sizes, 0)).sum(1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), first)


def proportions(texts: list[list[bytes]], table: np.ndarray) -> np.ndarray:
    """Share of each language in each text of at least one word, after choosing its set of languages."""
    sizes = np.array([len(t) for t in texts])
    words = [w for t in texts for w in t]
    scores = []
    for i in range(0, len(words), WORDS_AT_ONCE):
        codes, starts = trigrams(words[i: i + WORDS_AT_ONCE])
        scores.append(np.add.reduceat(table[codes], starts))
    scores = np.concatenate(scores).astype(float)
    top = scores.max(1, keepdims=True)
    likelihood, first = np.exp(scores - top), np.r_[0, np.cumsum(sizes)[:-1]]
    share, most = mixture(likelihood, np.ones((len(texts), table.shape[1])), first, sizes)
    # no proportions beat the likelihood found by more than this, as the logarithm is concave
    total = (likelihood * np.repeat(share, sizes, 0)).sum(1, keepdims=True)
    gain = np.add.reduceat(likelihood / np.maximum(total, 1e-300), first).max(1) / sizes
    most += sizes * np.log(np.maximum(gain, 1))
    rank = np.argsort(np.argsort(-share, 1, kind="stable"), 1)
    penalty = 1 + np.log(sizes)
    best, value, going = np.zeros_like(share), np.full(len(texts), -np.inf), np.arange(len(texts))
    for n in range(1, table.shape[1] + 1):
        going = going[most[going] - n * penalty[going] > value[going]]
        if not len(going):
            break
        own = np.zeros(len(texts), bool)
        own[going] = True
        size = sizes[going]
        share, found = mixture(likelihood[np.repeat(own, sizes)], (rank[going] < n).astype(float),
                               np.r_[0, np.cumsum(size)[:-1]], size)
        found -= n * penalty[going]
        better = found > value[going]
        best[going[better]], value[going[better]] = share[better], found[better]
    return best


def language_detector(labelled: DataFrame) -> Callable[[Column], Column]:
    """Learn from ``labelled`` (``text, lang``) and return a function from a text column to
    ``struct<lang, score, mixture>``: the main language, its share, and all shares above 0."""
    languages, table = learn_languages(labelled)

    @F.pandas_udf("lang string, score double, mixture map<string, double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        out = [(UNDETERMINED, 0.0, {})] * len(texts)
        waiting, size = [], 0

        def settle():
            for (i, _), share in zip(waiting, proportions([w for _, w in waiting], table)):
                out[i] = (languages[share.argmax()], min(1.0, float(share.max())),
                          {languages[k]: float(share[k]) for k in np.flatnonzero(share > 1e-6)})

        for i, text in enumerate(texts):
            if languages and text and any(map(str.isalpha, text)):
                waiting.append((i, letter_words(text)))
                size += len(waiting[-1][1])
                if size > WORDS_AT_ONCE:
                    settle()
                    waiting, size = [], 0
        if waiting:
            settle()
        return pd.DataFrame(out, columns=["lang", "score", "mixture"])

    return lambda text: detect(text.cast("string"))
