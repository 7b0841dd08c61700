"""Tables of small mergeable summaries, kept per load, that answer later questions without the raw rows.

Each load of raw rows is summed up by key and period and becomes one partition of the table, late rows
included.  Loads never touch one another, and repeating a load replaces only its own partition.
Questions merge the summaries of all loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sinks.snapshots import replace_partition

#: Size parameters: ranks within about 0.7%, distinct counts within about 0.8% (one standard error).
QUANTILE_K = 400
DISTINCT_LOG = 14


def add_load(rows: DataFrame, by: dict[str, Column], summaries: Sequence[Column], target: str, load: str) -> None:
    """Add ``summaries`` of ``rows``, grouped by the named columns of ``by``, to the table ``target``."""
    keys = [c.alias(name) for name, c in by.items()]
    replace_partition(rows.groupBy(*keys).agg(*summaries), target, "load", load)


def value_summaries(value: str) -> list[Column]:
    """The exact number of rows, and a sketch of the distribution of ``value``."""
    return [F.count("*").alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), QUANTILE_K).alias("sketch")]


def window_quantiles(summaries: DataFrame, key: str, day: str, as_of, days: Sequence[int], **shares: float) -> DataFrame:
    """``key, window_days, n`` and the quantiles ``shares`` over the ``n`` whole days before ``as_of``."""
    last = F.lit(as_of).cast("date")
    windows = F.filter(F.array(*[F.lit(n) for n in days]), lambda n: n >= F.datediff(last, F.col(day)))
    merged = (summaries.where((F.col(day) < last) & (F.col(day) >= F.date_sub(last, max(days))))
              .withColumn("window_days", F.explode(windows)).groupBy(key, "window_days")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")))
    return merged.select(key, "window_days", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()])


def entity_summary(entity: str) -> Column:
    """A sketch of the distinct values of ``entity`` that can be merged and intersected."""
    return F.theta_sketch_agg(entity, DISTINCT_LOG).alias("sketch")


def shared_between(summaries: DataFrame, key: str, month: str, earlier: tuple[str, str], later: tuple[str, str]) -> DataFrame:
    """``key, earlier, later, both``: estimated distinct entities of two periods and of their overlap.

    A period is its first and last month, as first days.
    """
    def merged(first: str, last: str) -> Column:
        within = F.col(month).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        return F.theta_union_agg(F.when(within, F.col("sketch")), DISTINCT_LOG)

    found = summaries.where(F.col(month).between(F.lit(min(earlier + later)).cast("date"), F.lit(max(earlier + later)).cast("date")))
    found = found.groupBy(key).agg(merged(*earlier).alias("a"), merged(*later).alias("b"))
    return found.select(key, F.theta_sketch_estimate("a").alias("earlier"), F.theta_sketch_estimate("b").alias("later"),
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both"))
