"""Distinct-count sketches per key and day, kept in a table and merged for any window.

A HyperLogLog sketch of a day's entities takes a few kilobytes at most, and the union of sketches
is the sketch of the union, so a window is answered without the raw rows.  The table is partitioned
by day: a later load, late rows included, rewrites only the days it holds, and loading rows twice
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_dir
from riskloom.sinks.snapshots import read_snapshots

LOG_REGISTERS = 12  # a standard error of 1.6%


def add_load(rows: DataFrame, key: str, entity: str, time_col: str, target: str) -> None:
    """Add ``rows`` to the sketch table ``target`` (``key, sketch, day``)."""
    spark = rows.sparkSession
    fresh = (rows.where(F.col(entity).isNotNull() & F.col(time_col).isNotNull())
             .groupBy(key, F.to_date(time_col).alias("day"))
             .agg(F.hll_sketch_agg(entity, F.lit(LOG_REGISTERS)).alias("sketch")).select(key, "sketch", "day"))
    staged = work_dir(spark, "sketches")
    fresh.write.parquet(staged)
    merged = fresh = spark.read.parquet(staged)
    saved = read_snapshots(spark, target)
    if saved is not None:
        own_days = saved.join(F.broadcast(fresh.select("day").distinct()), "day", "left_semi")
        both = own_days.select(key, "sketch", "day").unionByName(fresh)
        path = work_dir(spark, "merged-sketches")
        both.groupBy(key, "day").agg(F.hll_union_agg("sketch").alias("sketch")).write.parquet(path)
        merged = spark.read.parquet(path)
    (merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))


def distinct_in_windows(target: DataFrame, keys: DataFrame, key: str, as_of, days: Sequence[int], out: str) -> DataFrame:
    """Estimated distinct entities per key in the ``n`` whole days before ``as_of``, for each ``n`` of ``days``."""
    last = F.lit(as_of).cast("date")
    windows = F.array(*[F.lit(n) for n in days])
    seen = target.where((F.col("day") < last) & (F.col("day") >= F.date_sub(last, max(days)))).withColumn(
        "window_days", F.explode(F.filter(windows, lambda n: n >= F.datediff(last, F.col("day")))))
    found = seen.groupBy(key, "window_days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(out))
    return (keys.select(key).distinct().withColumn("window_days", F.explode(windows))
            .join(found, [key, "window_days"], "left")
            .select(key, "window_days", F.coalesce(out, F.lit(0)).cast("bigint").alias(out)))
