"""Validation counts observed during the write equal a separate count of the same rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.sources.tables import Sources
from riskloom.sources.validation import validate
from tests.conftest import data_root
from tests.fixtures import empty_sources, payment, store


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_observed_counts_equal_plain_counts(spark, folder):
    src = Sources(spark, os.path.join(data_root(), folder))
    target = tempfile.mkdtemp(prefix="riskloom-validate-")
    written = validate(src, target)
    assert _counts(written) == _counts(validate(src))
    payments = spark.read.parquet(os.path.join(target, "payments"))
    row = written.where("table_name = 'payments'").first()
    assert payments.where("outcome = 'kept_quarantined'").count() <= row.rows_quarantined
    assert payments.count() == row.rows_kept + payments.where("outcome = 'quarantined'").count()
    assert payments.where(F.col("outcome").isin("kept", "kept_quarantined")).count() == row.rows_kept


def test_empty_and_failed_rows(spark):
    # Made-up rows: one successful payment, one failed, one with no store.
    rows = [payment("a", "s1", "2024-01-01 10:00:00", 10), payment("b", "s1", "2024-01-01 11:00:00", 5, "F"),
            payment("c", None, "2024-01-01 12:00:00", 1)]
    src = empty_sources(spark, stores=[store("s1")], payments=rows)
    target = tempfile.mkdtemp(prefix="riskloom-validate-")
    got = {r.table_name: (r.rows_read, r.rows_kept, r.rows_quarantined) for r in validate(src, target).collect()}
    assert got["payments"] == (3, 2, 1)
    assert got["refunds"] == (0, 0, 0)
