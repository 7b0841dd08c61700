"""Exports of snapshot rows: report CSV, JSON lines, JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class EmptySnapshotError(RuntimeError):
    """Raised when a report is requested from an empty snapshot."""


def report_frame(df: DataFrame, digits: int = 4) -> DataFrame:
    """Dates as ``yyyy-MM-dd`` text and floating or decimal numbers rounded to ``digits`` places."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            c = F.round(c.cast("double"), digits)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_report(df: DataFrame, path: str, digits: int = 4) -> DataFrame:
    """Write ``df`` as a CSV dataset with a header row; an empty input is an error."""
    if df.isEmpty():
        raise EmptySnapshotError("the latest snapshot is empty; nothing to report")
    out = report_frame(df, digits)
    out.write.mode("overwrite").option("header", True).csv(path)
    return out


def json_safe(df: DataFrame, keep=()) -> DataFrame:
    """Every numeric column as double, other columns unchanged."""
    return df.select(*[
        F.col(f"`{f.name}`").cast("double").alias(f.name)
        if isinstance(f.dataType, NUMERIC) and f.name not in keep else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def export_json(df: DataFrame, path: str, keep=()) -> None:
    """Write feature records as JSON lines, numerics as doubles (NULLs kept as nulls)."""
    json_safe(df, keep).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN as NULL, since relational targets have no NaN."""
    return df.select(*[
        F.when(~F.isnan(F.col(f"`{f.name}`")), F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 256, mode: str = "append", connections: int = 16) -> None:
    """Insert ``df`` into a relational table in batches of ``batch_size`` rows, NaN as NULL.

    Each writing task opens one connection, so the JDBC writer coalesces to at
    most ``connections`` partitions first; a large cluster never opens more
    sessions than the database is sized for.
    """
    out = nan_to_null(df)
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(connections))
    out.write.mode(mode).option("batchsize", str(batch_size)).jdbc(url, table, mode=mode, properties=props)
