"""Dated snapshot tables.

A snapshot table is a Parquet dataset partitioned by ``snapshot_date``.
Writes use dynamic partition overwrite, so a rerun for a date replaces that
date's partition and leaves every other date untouched; the write is
idempotent, which is what makes a retried or resumed nightly run safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SNAPSHOT_DATE = "snapshot_date"


def stamp(df: DataFrame, run_date) -> DataFrame:
    """Add (or replace) the ``snapshot_date`` column."""
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return df.withColumn(SNAPSHOT_DATE, F.lit(day))


def replace_partition(df: DataFrame, target: str, column: str, value, fmt: str = "parquet") -> None:
    """Make the rows of ``df`` the partition ``column = value`` of ``target``; no rows empty it.

    Other partitions are untouched.  The rows are counted while they are written, as Spark's dynamic
    overwrite keeps the old partition when there are none.
    """
    written = Observation()
    (df.withColumn(column, F.lit(value)).observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).format(fmt).save(target))
    if not written.get["rows"]:
        df.drop(column).limit(0).write.mode("overwrite").format(fmt).save(f"{target.rstrip('/')}/{column}={value}")


def write_snapshot(df: DataFrame, target: str, run_date=None, fmt: str = "parquet") -> None:
    """Write ``df`` as the ``run_date`` partition of ``target``, replacing only that partition.

    Without ``run_date``, ``df`` carries ``snapshot_date`` itself and replaces the partitions it has rows for.
    """
    if run_date is not None:
        day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
        return replace_partition(df, target, SNAPSHOT_DATE, day, fmt)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SNAPSHOT_DATE).format(fmt).save(target))


def read_snapshots(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame | None:
    """The whole snapshot table, or ``None`` when nothing has been written yet."""
    try:
        return spark.read.format(fmt).load(target)
    except AnalysisException:
        return None


def read_partition(spark: SparkSession, target: str, run_date, fmt: str = "parquet") -> DataFrame | None:
    """Rows of one date (partition pruning keeps the read to that folder)."""
    table = read_snapshots(spark, target, fmt)
    if table is None:
        return None
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return table.where(F.col(SNAPSHOT_DATE) == F.lit(day))


def latest_snapshot(table: DataFrame, order_by: str | None = None) -> DataFrame:
    """Rows at the table-wide latest ``snapshot_date`` (a scalar subquery), optionally ordered."""
    newest = table.select(F.max(SNAPSHOT_DATE)).scalar()
    out = table.where(F.col(SNAPSHOT_DATE) == newest)
    return out.orderBy(F.asc_nulls_last(order_by)) if order_by else out
