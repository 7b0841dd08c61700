"""Walks along each entity's events in time order: the newest fact before an event, and sweeps over intervals.

A plain window per entity would put all events of a busy entity into one task.  Here each day of an
entity is aggregated first, the few daily values are carried forward, and each day's rows then start
from what the days before left.  So the rows of one entity are spread over its days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(events: DataFrame, combine: Callable[[Column], Column], *measures: str) -> DataFrame:
    """``events`` with each measure combined over all events of the same ``key`` up to and including this one.

    ``events`` has the columns ``key``, ``at`` (a timestamp without zone) and ``rank``, a number above 0
    that orders events of one instant.  ``combine`` is an aggregate such as ``F.sum`` or ``F.max``.
    """
    day = F.to_date("at")
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("key", day.alias("day")).agg(*[combine(F.col(m)).alias(m) for m in measures])
               .select("key", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("rank"),
                       *[combine(F.col(m)).over(earlier).cast(events.schema[m].dataType).alias(m) for m in measures]))
    so_far = Window.partitionBy("key", day).orderBy("at", "rank").rowsBetween(Window.unboundedPreceding, 0)
    rows = events.unionByName(carried, allowMissingColumns=True)
    return rows.withColumns({m: combine(F.col(m)).over(so_far) for m in measures}).where("rank > 0")


def latest_before(events: DataFrame, facts: DataFrame, key: str, time: str, fact_time: str, *fields: str) -> DataFrame:
    """``events`` with ``found``: ``fact_time`` and ``fields`` of the newest of ``facts`` before each event.

    Both frames have the column ``key``.  Facts of the same instant as the event are too late; among facts
    of one instant the one with the largest fields wins, in their order and NULL lowest.  ``found`` is NULL
    where there is none, where the key is NULL, or where the event has no time.
    """
    newest = F.struct(fact_time, *fields)
    facts = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(fact_time).alias("at"), F.lit(2).alias("rank"), newest.alias("found"))
    nothing = F.lit(None).cast(facts.schema["found"].dataType)
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = events.where(dated).select(F.col(key).alias("key"), F.col(time).alias("at"), F.lit(1).alias("rank"),
                                       nothing.alias("found"), F.struct("*").alias("event"))
    # Facts sort after the events of their instant, which therefore don't see them.
    answered = running(facts.unionByName(asked, allowMissingColumns=True), F.max, "found")
    return answered.where("event is not null").select("event.*", "found").unionByName(
        events.where(~dated).withColumn("found", nothing))


def peak_overlap(intervals: DataFrame, key: str, start: str, end: str, amount: str, at_starts: bool = False) -> DataFrame:
    """The largest total ``amount`` of intervals open at once: ``key, peak_amount, peak_at, open``.

    An interval is open from ``start`` on and no longer at ``end`` (NULL: for ever); one that ends at or
    before its start never is.  ``peak_at`` is the first instant with that total and ``open`` the number of
    intervals open then.  With ``at_starts``, only instants at which an interval starts are looked at.
    """
    money = F.coalesce(F.col(amount), F.lit(0)).cast("decimal(28,2)")
    one = F.lit(1).cast("bigint")
    ends = F.array(F.struct(F.col(start).alias("at"), money.alias("total"), one.alias("open"), one.alias("starts")),
                   F.struct(F.col(end).alias("at"), (-money).cast("decimal(28,2)").alias("total"), (-one).alias("open"),
                            F.lit(0).cast("bigint").alias("starts")))
    changes = intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start))).select(
        F.col(key).alias("key"), F.inline(ends)).where("at is not null")
    instants = changes.groupBy("key", "at").agg(
        F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("open").alias("open"), F.sum("starts").alias("starts"))
    totals = running(instants.withColumn("rank", F.lit(1)), F.sum, "total", "open")
    if at_starts:
        totals = totals.where("starts > 0")
    best = F.min(F.struct((-F.col("total")).alias("less"), "at", "open")).alias("best")
    return totals.groupBy(F.col("key").alias(key)).agg(best).select(
        key, (-F.col("best.less")).cast("decimal(28,2)").alias("peak_amount"), F.col("best.at").alias("peak_at"),
        F.col("best.open").alias("open"))
