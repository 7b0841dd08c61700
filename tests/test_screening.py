"""Labelled store-months, screening, drift, forecast, sketches and the feature catalogue on small made-up rows."""

import datetime as dt
import math
import os
import random
import statistics
import tempfile

import pytest

from riskloom.operators.sketches import add_load, distinct_in_windows
from riskloom.plans import matrix
from riskloom.plans.context import Context
from riskloom.sinks.dictionary import compare_ids
from tests.fixtures import empty_sources, payment, store, ts


def test_a_later_load_touches_only_its_days(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="riskloom-sketches-"), "table")
    load = lambda *rows: add_load(spark.createDataFrame([(s, c, ts(t)) for s, c, t in rows], "s string, c string, t timestamp_ntz"),
                                  "s", "c", "t", table)
    files = lambda day: sorted(f for f in os.listdir(f"{table}/day={day}") if f.endswith(".parquet"))
    load(("a", "x", "2024-03-01 10:00:00"), ("a", "y", "2024-03-02 10:00:00"), ("a", None, "2024-03-02 10:00:00"))
    before = files("2024-03-01")
    late = ("a", "x", "2024-03-02 12:00:00"), ("a", "z", "2024-03-02 12:00:00"), ("b", "x", "2024-03-03 00:00:00")
    load(*late)
    load(*late)
    assert files("2024-03-01") == before
    keys = spark.createDataFrame([("a",), ("b",), ("a",)], "s string")
    got = distinct_in_windows(spark.read.parquet(table), keys, "s", "2024-03-03", (1, 7), "n").collect()
    assert {(r.s, r.window_days): r.n for r in got} == {("a", 1): 3, ("a", 7): 3, ("b", 1): 0, ("b", 7): 0}


def test_matrix_columns_carry_their_catalogue_ids(spark):
    ids = matrix.feature_ids(matrix.feature_matrix(Context.at(empty_sources(spark, stores=[store("s1")]), "2024-03-15")))
    assert len(ids) == len(set(ids.values())) == 299
    assert (ids["net_inflow_3m"], ids["peer_variance_1m"], ids["late4_90d"]) == ("sh102", "sh028", "st130")
    catalogue = spark.createDataFrame([(1, "sh102", "old"), (2, "SH102", None), (3, "gone", "x")],
                                      "entry_no long, feature_id string, label string").selectExpr("*", "'payment' family")
    found = {r.feature_id: (r.status, r.label) for r in compare_ids(["sh102", "st001"], catalogue).collect()}
    assert found == {"SH102": ("present", None), "GONE": ("missing", "x"), "ST001": ("unexpected", None)}
