"""Observation anchors and the point-in-time cut.

An anchor is a pair ``(entity, as_of)``; a fact is visible at an anchor when
its time is at or before ``as_of`` midnight.  Three shapes are supported and
all produce the same columns, so every feature works unchanged for a nightly
snapshot, a monthly history or a per-entity backtest:

* one date for all entities: the cut is a literal filter that reaches the
  Parquet scan, and no join is needed;
* a short list of dates for all entities: each fact row is exploded into the
  dates that can see it, which equals the union of the single-date runs
  without a join;
* arbitrary per-entity dates: an equi-join on the entity key with a range
  residual.  Adaptive execution splits a skewed entity's partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.windows import midnight

AS_OF = "as_of"


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


class Anchors:
    """Observation points ``(key, as_of)`` and the cut of facts at them."""

    def __init__(self, frame: DataFrame, key: str = "store_id",
                 dates: Sequence[dt.date] | None = None):
        self.frame = frame
        self.key = key
        self.dates = tuple(dates) if dates is not None else None

    # -- construction -----------------------------------------------------
    @classmethod
    def single(cls, entities: DataFrame, as_of, key: str = "store_id") -> "Anchors":
        """Every distinct entity at one date."""
        day = _date(as_of)
        frame = entities.select(key).distinct().withColumn(AS_OF, F.lit(day))
        return cls(frame, key, (day,))

    @classmethod
    def dates_for_all(cls, entities: DataFrame, dates: Sequence, key: str = "store_id") -> "Anchors":
        """Every distinct entity at each of a short, fixed list of dates."""
        days = sorted({_date(d) for d in dates})
        frame = (entities.select(key).distinct()
                 .withColumn(AS_OF, F.explode(F.array(*[F.lit(d) for d in days]))))
        return cls(frame, key, days)

    @classmethod
    def per_entity(cls, frame: DataFrame, key: str = "store_id") -> "Anchors":
        """Given ``(key, as_of)`` rows, one date or several per entity."""
        return cls(frame.select(key, F.col(AS_OF).cast("date").alias(AS_OF)), key, None)

    @property
    def is_single(self) -> bool:
        return self.dates is not None and len(self.dates) == 1

    @property
    def keys(self) -> list[str]:
        return [self.key, AS_OF]

    def as_of_col(self) -> Column:
        """The observation date of a cut row (a literal for a single date)."""
        if self.is_single:
            return F.lit(self.dates[0])
        return F.col(AS_OF)

    # -- the cut ------------------------------------------------------------
    def cut(self, facts: DataFrame, time_col: str | None, key: str | None = None) -> DataFrame:
        """Facts visible at each anchor, with an ``as_of`` column.

        ``time_col=None`` attaches the anchors without a time condition (for
        tables with no history, or facts filtered later).
        """
        key = key or self.key
        t = F.col(time_col) if time_col else None
        if self.dates is not None:
            if len(self.dates) == 1:
                day = self.dates[0]
                out = facts if t is None else facts.where(t <= F.lit(dt.datetime.combine(day, dt.time())))
                return out.withColumn(AS_OF, F.lit(day))
            if t is None:
                return facts.withColumn(AS_OF, F.explode(F.array(*[F.lit(d) for d in self.dates])))
            latest = dt.datetime.combine(max(self.dates), dt.time())
            seen_by = F.filter(F.array(*[F.lit(d) for d in self.dates]),
                               lambda d: midnight(d) >= t)
            return facts.where(t <= F.lit(latest)).withColumn(AS_OF, F.explode(seen_by))
        joined = facts.join(self.frame.withColumnRenamed(self.key, key), key, "inner")
        if t is None:
            return joined
        # Dealt out by time as well, so that the rows of a hot entity don't stay in one task after the join.
        return joined.where(t <= midnight(F.col(AS_OF))).repartition(F.col(key), t)

    def cut_buckets(self, buckets: DataFrame, day_col: str = "day", key: str | None = None) -> DataFrame:
        """Daily buckets (see ``day_buckets``) visible at each anchor, with an ``as_of`` column.

        A day before ``as_of`` is wholly visible; on ``as_of`` itself only the
        rows timed exactly at midnight are, so its ``*_rest`` columns become 0,
        and a day without any visible row is left out.
        Rolling facts up to days before attaching the anchors means a list of
        dates multiplies the small daily table, not the raw rows, and the raw
        rows are partially aggregated before any shuffle.
        """
        key = key or self.key
        d = F.col(day_col)
        if self.dates is not None:
            days = F.filter(F.array(*[F.lit(x) for x in self.dates]), lambda a: a >= d)
            out = buckets.where(d <= F.lit(max(self.dates))).withColumn(AS_OF, F.explode(days))
        else:
            out = (buckets.join(self.frame.withColumnRenamed(self.key, key), key, "inner")
                   .where(d <= F.col(AS_OF)))
        on_day = d == F.col(AS_OF)
        rest = [c for c in buckets.columns if c == "n_rest" or c.endswith("_rest")]
        return out.select(*[
            F.when(on_day, F.lit(0).cast(buckets.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in rest else F.col(c) for c in out.columns]).where("n_mid + n_rest > 0")

    def finish(self, *aggregates: DataFrame) -> DataFrame:
        """Left-join per-anchor aggregates onto the anchors: one row per anchor."""
        out = self.frame
        for agg in aggregates:
            out = out.join(agg, self.keys, "left")
        return out
