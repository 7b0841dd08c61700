"""Mixing sources to target weights.

Each source gets a share of all words by its weight.  A source too small for its share is repeated
at most ``max_repeats`` times; what it cannot fill goes to the others by weight.  The repetition
rate of a source is its target over its size, and every document of it is taken ``floor(rate)``
times plus once more with a probability equal to the fraction, decided by a hash of its id.

A source with few or very long documents can land far from its target by bad luck, so the totals
are tallied for several hash seeds at once, and each source uses the seed that comes nearest.
Reruns give the same mix.

Defined results: a NULL or empty text has no words and is taken by its source's rate like any other;
a NULL source is a source of its own; a source without words has target 0 and is left out; repeated
rows are each taken alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import WORD, saved

MAX_REPEATS = 3
SEEDS = 16


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD)).cast("long")


def cyclic_weights(sources: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """``source, weight`` with the weights dealt in turn to the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (place % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(totals: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` and ``rate`` to ``totals`` (``source, source_size, weight``).

    The level (words per unit of weight) rises as small sources hit their cap; each pass fixes the
    sources capped at the present level and shares the rest.  Only three sums reach the driver.
    """
    cap = F.col("source_size") * float(max_repeats)
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        fixed, weight, n = totals.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))),
                                      F.count(F.when(full, 1))).first()
        if n == capped or not weight:
            break
        level, capped = max(level, (total - (fixed or 0.0)) / weight), n
    target = F.least(cap, F.col("weight") * F.lit(level))
    return totals.withColumn("target", target).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def copies(id_col: Column, rate: Column, seed) -> Column:
    """How often the mix takes a document: the whole part of ``rate``, plus one by a hashed coin."""
    coin = F.shiftrightunsigned(F.xxhash64(id_col, seed), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (coin < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_rates(sizes: DataFrame, weights: DataFrame | None = None, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, rate, seed`` for ``sizes`` (``id, source, size``), a row per source."""
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    weights = cyclic_weights(totals) if weights is None else weights
    weighted = totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source"))).select(
        "t.source", "source_size", "weight")
    rates = saved(source_targets(weighted, max_repeats), "source-rates")
    tallies = _with_rates(sizes, rates).groupBy("source").agg(*[
        F.sum(F.col("size") * copies(F.col("id"), F.col("rate"), F.lit(k))).alias(f"taken{k}") for k in range(SEEDS)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("off"),
                                          F.lit(k).alias("seed")) for k in range(SEEDS)]))
    return saved(rates.alias("r").join(tallies.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
                 .select("r.source", "source_size", "target", "rate", best["seed"].alias("seed")), "mixing-rates")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    return rows.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))).select(
        "d.*", *[F.col(f"r.{c}") for c in rates.columns if c != "source"])


def document_sizes(docs: DataFrame) -> DataFrame:
    """``id, source, size`` of every document, kept as a table so that texts are read once."""
    return saved(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")), "sizes")


def mixture(docs: DataFrame, weights: DataFrame | None = None, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per document: ``id, source, size, source_size, target, rate, seed, copies``."""
    sizes = document_sizes(docs)
    rows = _with_rates(sizes, mixing_rates(sizes, weights, max_repeats))
    return rows.withColumn("copies", copies(F.col("id"), F.col("rate"), F.col("seed")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as its source's rate takes it."""
    rates = mixing_rates(document_sizes(docs), weights, max_repeats).select("source", "rate", "seed")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    taken = _with_rates(docs.select(row, F.col("doc_id").alias("id"), "source"), rates)
    times = copies(F.col("id"), F.col("rate"), F.col("seed")).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
