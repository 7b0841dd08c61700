"""The backtest pipeline and the list of stores a stopped run still owes."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.functions.arith import LIMIT
from riskloom.operators.asof import AS_OF
from riskloom.plans import matrix, pipeline
from riskloom.sinks.snapshots import write_snapshot
from riskloom.sources.tables import Sources
from tests.conftest import sf_dir
from tests.fixtures import empty_sources, payment, store

RUN = dt.date(2025, 1, 1)


def _usable(v) -> bool:
    return v is not None and not math.isnan(v) and v != -1 and abs(v) < LIMIT


def test_backtest_keeps_anchor_dates_and_pools_peers_over_them(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    stores = sorted(r.store_id for r in src["stores"].select("store_id").distinct().collect())[:12]
    dates = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30)]
    anchors = spark.createDataFrame([(s, dates[i % 3]) for i, s in enumerate(stores)], ["store_id", AS_OF])
    out = pipeline.backtest(src, tempfile.mkdtemp(prefix="riskloom-backtest-"), anchors, RUN)
    rows = [r.asDict() for r in out.collect()]
    assert sorted((r["store_id"], r[AS_OF]) for r in rows) == sorted(
        (s, dates[i % 3]) for i, s in enumerate(stores))
    assert {r["snapshot_date"] for r in rows} == {RUN}
    # Peers are the value minus the mean of usable values of the same level-2
    # industry over every anchor, whatever its date; NULL and "" are one group.
    for f in matrix.PEER_FEATURES:
        groups: dict = {}
        for r in rows:
            if _usable(r[f]):
                groups.setdefault(r["industry_l2"] or None, []).append(r[f])
        for r in rows:
            values = groups.get(r["industry_l2"] or None)
            want = r[f] - sum(values) / len(values) if _usable(r[f]) and values else None
            got = r[f"peer_{f}"]
            assert (got is None) == (want is None), (f, r["store_id"])
            if want is not None:
                assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-6), (f, r["store_id"])


def test_pending_stores_are_those_missing_from_the_day(spark):
    path = sf_dir("sf0.001")
    stores = {r.store_id for r in spark.read.parquet(os.path.join(path, "stores.parquet"))
              .select("store_id").distinct().collect()}
    target = tempfile.mkdtemp(prefix="riskloom-pending-")
    assert {r.store_id for r in jobs.pending_stores(spark, path, target, RUN).collect()} == stores
    done = sorted(stores)[: len(stores) // 2]
    write_snapshot(spark.createDataFrame([(s, 1.0) for s in done], "store_id string, x double"), target, RUN)
    write_snapshot(spark.createDataFrame([(s, 1.0) for s in stores], "store_id string, x double"),
                   target, RUN - dt.timedelta(days=1))
    got = {r.store_id for r in jobs.pending_stores(spark, path, target, RUN).collect()}
    assert got == stores - set(done)


def test_rows_are_looked_up_by_store_only_for_few_stores(spark):
    """Made-up payments of four stores."""
    stores = [store(f"s{i}") for i in range(4)]
    src = empty_sources(spark, stores=stores + stores[:1], payments=[
        payment(f"o{i}", f"s{i}", "2024-09-01 10:00:00", 5) for i in range(4)])
    ids = src["stores"].select("store_id").distinct()
    assert pipeline.rows_for(src, ids) is src
    few = pipeline.rows_for(src, ids.where("store_id = 's2'"))
    assert [r.order_no for r in few["payments"].collect()] == ["o2"]
