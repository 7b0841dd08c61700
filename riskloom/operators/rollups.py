"""Shuffle-friendly rollups that many features share.

``day_buckets`` rolls event rows up to one row per key and calendar day.  Rows
timed exactly at midnight are kept apart from the rest of the day, so any
window whose bounds are midnights can still be evaluated exactly on the
rollup (see :meth:`riskloom.functions.windows.Window.day_total`).  Partial
aggregation runs before the shuffle, so a key with a third of all rows sends
at most one row per day and map task.

``entity_flags`` rolls rows up to one row per key and entity (customer,
order, application) with boolean "had a qualifying row" flags and per-entity
maxima.  Counting entities is then a plain ``count_if`` at key level, which
plans as two ordinary aggregations instead of the ``Expand`` that several
``count(distinct)`` columns would produce.  The entity is part of the shuffle
key, so a hot key is spread over its entities.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arith import split_amount
from riskloom.functions.windows import midnight

DAY = "day"


def day_buckets(rows: DataFrame, keys: Sequence[str], time_col: str,
                sums: Mapping[str, Column]) -> DataFrame:
    """Per key and day: ``n_mid``/``n_rest`` row counts and ``{name}_mid``/``{name}_rest`` sums.

    Sums of only NULL values are 0, like a day without rows.
    """
    t = F.col(time_col)
    day = F.to_date(t)
    at_mid = t == midnight(day)
    aggs = [F.count_if(at_mid).alias("n_mid"), F.count_if(~at_mid).alias("n_rest")]
    for name, value in sums.items():
        aggs.append(F.coalesce(F.sum(F.when(at_mid, value)), F.lit(0)).alias(f"{name}_mid"))
        aggs.append(F.coalesce(F.sum(F.when(~at_mid, value)), F.lit(0)).alias(f"{name}_rest"))
    return rows.groupBy(*keys, day.alias(DAY)).agg(*aggs)


def split_buckets(days: DataFrame, *names: str) -> DataFrame:
    """Daily buckets with ``{name}_high`` and ``{name}_low``, the integers of each amount for fast exact sums."""
    added = {}
    for name in names:
        for part in ("mid", "rest"):
            high, low = split_amount(F.col(f"{name}_{part}"))
            added |= {f"{name}_high_{part}": high, f"{name}_low_{part}": low}
    return days.withColumns(added)


# Flags that share an integer column.
FLAGS_PER_WORD = 16


def packed_flags(rows: DataFrame, keys: Sequence[str], entity: str, flags: Mapping[str, Column],
                 maxima: Mapping[str, Column] | None = None) -> DataFrame:
    """:func:`entity_flags` with up to ``FLAGS_PER_WORD`` flags in one integer, so that rows stay short."""
    conditions = list(flags.values())
    aggs = []
    for i in range(0, len(conditions), FLAGS_PER_WORD):
        bits = [F.when(c, F.lit(1 << n)).otherwise(F.lit(0)) for n, c in enumerate(conditions[i:i + FLAGS_PER_WORD])]
        aggs.append(F.bit_or(reduce(Column.bitwiseOR, bits)).alias(f"flags_{i // FLAGS_PER_WORD}"))
    aggs += [F.max(v).alias(name) for name, v in (maxima or {}).items()]
    return rows.where(F.col(entity).isNotNull()).groupBy(*keys, entity).agg(*aggs)


def unpacked_flags(packed: DataFrame, keys: Sequence[str], entity: str, flags: Sequence[str],
                   maxima: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`packed_flags` with a boolean column per flag."""
    return packed.select(*keys, entity, *[
        (F.col(f"flags_{i // FLAGS_PER_WORD}").bitwiseAND(F.lit(1 << i % FLAGS_PER_WORD)) != 0).alias(name)
        for i, name in enumerate(flags)], *maxima)


def entity_flags(rows: DataFrame, keys: Sequence[str], entity: str,
                 flags: Mapping[str, Column], maxima: Mapping[str, Column] | None = None) -> DataFrame:
    """Per key and non-NULL entity: whether any row meets each flag's condition, and ``max`` of each value."""
    maxima = maxima or {}
    return unpacked_flags(packed_flags(rows, keys, entity, flags, maxima), keys, entity, list(flags), list(maxima))
