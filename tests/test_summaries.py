"""Answers from saved summaries against the raw rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators import summaries
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_sizes_lie_near_the_exact_quantiles(spark, folder):
    path = sf_dir(folder)
    found = {(r.industry_l2, r.window_days): r for r in jobs.payment_size_quantiles(spark, path).collect()}
    exact = duckdb.sql(f"""
        SELECT nullif(industry_l2, '') AS i, w, list(CAST(amount AS DOUBLE)) FROM '{path}/payments.parquet' p
        LEFT JOIN (SELECT DISTINCT store_id, industry_l2 FROM '{path}/stores.parquet') s USING (store_id),
        (SELECT unnest([7, 30, 90, 360]) AS w)
        WHERE status = 'S' AND amount IS NOT NULL AND created_at < DATE '2024-09-30' AND created_at >= DATE '2024-09-30' - w
        GROUP BY ALL""").fetchall()
    assert set(found) == {(i, w) for i, w, _ in exact}
    for industry, window, amounts in exact:
        row = found[industry, window]
        assert row.payments == len(amounts)
        for share, value in ((0.5, row.median), (0.95, row.p95)):
            assert sum(a <= value for a in amounts) >= (share - 0.02) * len(amounts)
            assert sum(a < value for a in amounts) <= (share + 0.02) * len(amounts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returning_applicants(spark, folder):
    path = sf_dir(folder)
    exact = {s: (set(a or []) - {None}, set(b or []) - {None}) for s, a, b in duckdb.sql(f"""
        SELECT store_id, list(customer_id) FILTER (applied_at < DATE '2024-07-01'),
          list(customer_id) FILTER (applied_at >= DATE '2024-07-01')
        FROM '{path}/applications.parquet'
        WHERE status IN (130, 140, 160) AND product_code <> '1' AND applied_at >= DATE '2024-04-01'
          AND applied_at < DATE '2024-10-01' AND (product_type LIKE 'cardless%' OR product_type LIKE 'revolving%')
        GROUP BY store_id""").fetchall()}
    stores = {s for s, in duckdb.sql(f"SELECT DISTINCT store_id FROM '{path}/stores.parquet'").fetchall()}
    rows = jobs.returning_applicants(spark, path).collect()
    assert len(rows) == len(stores)
    for r in rows:
        a, b = exact.get(r.store_id, (set(), set()))
        room = max(1, 0.05 * len(a | b))
        for got, want in ((r.earlier_applicants, a), (r.later_applicants, b), (r.in_both, a & b)):
            assert abs(got - len(want)) <= room
        assert (r.earlier_applicants == 0, r.later_applicants == 0) == (not a, not b)


def test_repeated_loads_change_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(None, "2024-01-05", 1.0), ("a", "2024-01-05", 3.0), ("a", "2024-01-04", 9.0)], "k string, d string, v double")
    day, table = F.to_date("d"), str(tmp_path / "table")
    add = lambda load, part: summaries.add_load(part, {"k": F.col("k"), "day": day}, summaries.value_summaries("v"), table, load)
    for load, part in (("first", rows), ("second", rows.where("k = 'a'")), ("second", rows.where("k = 'a'")), ("third", rows)):
        add(load, part)
    add("third", rows.where("false"))  # a load that turns out to be empty takes its rows away
    found = summaries.window_quantiles(spark.read.parquet(table), "k", "day", "2024-01-06", (1, 2), low=0.0).collect()
    assert {(r.k, r.window_days): (r.n, r.low) for r in found} == {
        (None, 1): (1, 1.0), (None, 2): (1, 1.0), ("a", 1): (2, 3.0), ("a", 2): (4, 3.0)}
