"""Nightly snapshot, backtest and restartable incremental refresh of the feature matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import LIMIT
from riskloom.operators.asof import AS_OF, Anchors
from riskloom.plans import matrix
from riskloom.plans.context import KEY, Context
from riskloom.plans.profile import first_bad_month
from riskloom.session import work_dir
from riskloom.sinks.snapshots import SNAPSHOT_DATE, read_partition, stamp, write_snapshot
from riskloom.sources.tables import TABLE_NAMES, Sources


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def daily_snapshot(sources: Sources, target: str, as_of, run_date=None, old_slips: bool = False) -> DataFrame:
    """Compute the matrix for every store at ``as_of`` and replace the ``run_date`` partition.

    ``old_slips`` repeats the known slips of early snapshots in net inflow (see ``Context``).
    """
    spark = sources.spark
    run_date = _day(run_date or as_of)
    ctx = Context.at(sources, as_of, materialize=True, old_slips=old_slips)
    write_snapshot(matrix.feature_matrix(ctx), target, run_date)
    return read_partition(spark, target, run_date)


def backtest(sources: Sources, target: str, anchors: DataFrame | None = None, run_date=None) -> DataFrame:
    """The matrix at each store's own anchor date (default: first bad month end).

    Rows keep ``as_of`` and carry the run date as ``snapshot_date``; peers
    are pooled over all anchors, whatever their date.
    """
    spark = sources.spark
    anchors = anchors if anchors is not None else first_bad_month(sources["performance"])
    run_date = _day(run_date or dt.date.today())
    ctx = Context.at_anchors(sources, anchors, materialize=True)
    write_snapshot(matrix.feature_matrix(ctx, peer_keys=()), target, run_date)
    return read_partition(spark, target, run_date)


def pending_stores(stores: DataFrame, *saved: DataFrame | None) -> DataFrame:
    """Distinct stores without a row in any of the day's ``saved`` or partial results."""
    todo = stores.select(KEY).distinct()
    for done in saved:
        if done is not None:
            todo = todo.join(done.select(KEY).distinct(), KEY, "left_anti")
    return todo


def partial_path(target: str) -> str:
    """Where a refresh keeps the rows it has computed but not yet merged into ``target``."""
    return f"{target.rstrip('/')}_partial"


def only_stores(sources: Sources, stores: DataFrame) -> Sources:
    """``sources`` with every table that names a store cut down to ``stores``."""
    for name in TABLE_NAMES:
        if KEY in sources[name].columns:
            sources = sources.with_frame(name, sources[name].join(stores, KEY, "left_semi"))
    return sources


def rows_for(sources: Sources, stores: DataFrame) -> Sources:
    """Enough of ``sources`` for features of the distinct ``stores``.

    Looking up the store of every row only pays while that leaves out most rows, so all are kept for most stores.
    """
    most = 2 * stores.count() > sources["stores"].select(KEY).distinct().count()
    return sources if most else only_stores(sources, stores)


def _unclamp(df: DataFrame, columns) -> DataFrame:
    """Stored +/-LIMIT back to +/-infinity before peers are recomputed."""
    return df.select(*[
        F.when(F.col(c) == LIMIT, F.lit(float("inf"))).when(F.col(c) == -LIMIT, F.lit(float("-inf")))
        .otherwise(F.col(c)).alias(c, metadata=df.schema[c].metadata) if c in columns else F.col(c) for c in df.columns])


def incremental_refresh(sources: Sources, target: str, as_of, run_date=None, slices: int = 1) -> DataFrame:
    """Restartable nightly run.

    Only stores missing from the day's partition and from the partial results
    of a stopped run are computed, from their own rows alone unless most
    stores are missing.  They are computed in ``slices``, each saved when
    done, so a run that is stopped loses one slice at most.  The new rows are
    merged with the saved ones, peer deviations are recomputed over the whole day because every store's
    peers may have changed, and the day's partition is replaced.  With no
    store missing nothing is computed.  The merged rows are staged in the
    shared work folder first, so the partition is never read and overwritten
    by the same job.
    """
    spark = sources.spark
    run_date = _day(run_date or as_of)
    saved = read_partition(spark, target, run_date)
    partial = partial_path(target)
    todo_path = work_dir(spark, "pending-stores")
    pending_stores(sources["stores"], saved, read_partition(spark, partial, run_date)).write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    for i in range(slices):
        own = todo.where(F.pmod(F.xxhash64(KEY), F.lit(slices)) == i)
        if own.isEmpty():
            continue
        anchors = Anchors(own.withColumn(AS_OF, F.lit(_day(as_of))), KEY, (_day(as_of),))
        fresh = matrix.base_matrix(Context(rows_for(sources, own), anchors, materialize=True))
        stamp(fresh, run_date).write.mode("append").partitionBy(SNAPSHOT_DATE).parquet(partial)
    fresh = read_partition(spark, partial, run_date)
    if fresh is not None and saved is not None:
        fresh = fresh.join(saved.select(KEY), KEY, "left_anti")
    if fresh is None or fresh.isEmpty():
        return saved
    merged = fresh.drop(SNAPSHOT_DATE)
    if saved is not None:
        peer_cols = [f"peer_{f}" for f in matrix.PEER_FEATURES]
        old = saved.drop(SNAPSHOT_DATE, *[c for c in peer_cols if c in saved.columns])
        merged = _unclamp(old, [c for c in old.columns if c in matrix.PEER_FEATURES]).unionByName(merged)
    staging = work_dir(spark, "refresh-staging")
    merged.write.parquet(staging)
    write_snapshot(matrix.clamp_all(matrix.with_peers(spark.read.parquet(staging))), target, run_date)
    return read_partition(spark, target, run_date)
