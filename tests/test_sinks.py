"""Snapshot tables, report, JSON and dictionary exports."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.sinks.dictionary import DICTIONARY_SCHEMA, attach, latest_entries
from riskloom.sinks.exports import EmptySnapshotError, export_json, export_report, nan_to_null
from riskloom.sinks.snapshots import latest_snapshot, read_partition, read_snapshots, write_snapshot
from tests.conftest import sf_dir


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="riskloom-sink-")


def test_rerun_replaces_only_its_partition(spark):
    target = os.path.join(fresh_dir(), "profile")
    first = jobs.snapshot_write(spark, sf_dir("sf0.001"), as_of="2024-06-30", target=target)
    n = first.count()
    jobs.snapshot_write(spark, sf_dir("sf0.001"), as_of="2024-09-30", target=target)
    again = jobs.snapshot_write(spark, sf_dir("sf0.001"), as_of="2024-09-30", target=target)
    assert again.count() == n
    assert read_partition(spark, target, "2024-06-30").count() == n
    assert read_snapshots(spark, target).count() == 2 * n
    assert again.select("store_id").distinct().count() == n


def test_rerun_without_rows_empties_its_partition(spark):
    target = os.path.join(fresh_dir(), "t")
    df = spark.createDataFrame([("a", 1.0)], "store_id string, x double")
    for day, rows in (("2024-01-01", df), ("2024-01-02", df), ("2024-01-02", df.where("x > 1"))):
        write_snapshot(rows, target, day)
    assert [str(r.snapshot_date) for r in read_snapshots(spark, target).collect()] == ["2024-01-01"]
    assert read_partition(spark, target, "2024-01-02").count() == 0


def test_latest_snapshot_and_report(spark):
    target = os.path.join(fresh_dir(), "t")
    df = spark.createDataFrame([("a", 1.234567), ("b", None)], "store_id string, x double")
    write_snapshot(df, target, dt.date(2024, 1, 1))
    write_snapshot(df.where("store_id = 'a'"), target, dt.date(2024, 2, 1))
    latest = latest_snapshot(read_snapshots(spark, target), "store_id")
    out = export_report(latest, os.path.join(fresh_dir(), "r"))
    rows = out.collect()
    assert [r.store_id for r in rows] == ["a"]
    assert rows[0].x == pytest.approx(1.2346) and rows[0].snapshot_date == "2024-02-01"


def test_empty_report_is_an_error(spark):
    empty = spark.createDataFrame([], "store_id string, snapshot_date date")
    with pytest.raises(EmptySnapshotError):
        export_report(empty, os.path.join(fresh_dir(), "r"))


def test_json_numbers_are_doubles(spark):
    out = os.path.join(fresh_dir(), "j")
    df = spark.createDataFrame([("a", 3, 7, None)], "store_id string, n bigint, f int, x double")
    export_json(df, out)
    line = json.loads(spark.read.text(out).first().value)
    assert line == {"store_id": "a", "n": 3.0, "f": 7.0, "x": None}
    assert isinstance(line["n"], float)


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), 1.0)], "a double, b double")
    assert nan_to_null(df).first().asDict() == {"a": None, "b": 1.0}


def test_dictionary_keeps_last_entry_per_upper_id(spark):
    d = spark.createDataFrame([("net_3m", "payment", "g", "old", "double", "d", 1),
                               ("NET_3M", "payment", "g", "new", "double", "d", 2),
                               ("other", "payment", "g", "x", "double", "d", 3)], DICTIONARY_SCHEMA)
    latest = {r.key: r.label for r in latest_entries(d).collect()}
    assert latest["NET_3M"] == "new"
    snap = spark.createDataFrame([("s", 1.0)], "store_id string, net_3m double")
    commented, matched = attach(snap, d)
    assert commented.schema["net_3m"].metadata["comment"] == "new"
    assert {r.column_name: r.label for r in matched.collect()} == {"store_id": None, "net_3m": "new"}


def test_dictionary_reads_the_catalogue(spark):
    """Every matrix column is described by the last catalogue entry of its id, where there is one."""
    import duckdb
    path = sf_dir("sf0.001")
    rows = jobs.feature_dictionary(spark, path).collect()
    entries = dict(duckdb.sql(f"SELECT upper(feature_id), arg_max(struct_pack(l := label), entry_no) "
                              f"FROM '{path}/catalogue.parquet' GROUP BY 1").fetchall())
    described = [r for r in rows if r.catalogue_id in entries and entries[r.catalogue_id]["l"]]
    assert len(described) > 250 and all(r.label == entries[r.catalogue_id]["l"] for r in described)
    assert len({r.column_name for r in rows}) == len(rows) > 299


def test_daily_snapshot_and_incremental_refresh_agree(spark):
    """A refresh after a run stopped half-way equals a complete run."""
    from riskloom.plans import matrix, pipeline
    from riskloom.sources.tables import Sources
    src = Sources(spark, sf_dir("sf0.001"))
    full_target = os.path.join(fresh_dir(), "full")
    full = pipeline.daily_snapshot(src, full_target, "2024-09-30")
    half = full.where(F.abs(F.hash("store_id")) % 2 == 0).drop(
        *[c for c in full.columns if c.startswith("peer_")])
    part_target = os.path.join(fresh_dir(), "part")
    write_snapshot(half.drop("snapshot_date"), part_target, "2024-09-30")
    refreshed = pipeline.incremental_refresh(src, part_target, "2024-09-30")
    a = {r.store_id: r.asDict() for r in full.collect()}
    b = {r.store_id: r.asDict() for r in refreshed.collect()}
    assert a.keys() == b.keys()
    for store_id, row in a.items():
        for col, value in row.items():
            other = b[store_id][col]
            if isinstance(value, float) and isinstance(other, float):
                assert math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9), (store_id, col)
            else:
                assert value == other, (store_id, col)
    assert {f"peer_{f}" for f in matrix.PEER_FEATURES} <= set(full.columns)
