"""Properties of the point-in-time cut and of the anchors."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.asof import AS_OF
from riskloom.plans import applications, loans, payments
from riskloom.plans.context import Context
from riskloom.plans.parts import run
from riskloom.sources.tables import Sources
from tests.compare import rows_of
from tests.conftest import sf_dir

DATES = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30)]


def _rows(df: DataFrame):
    return sorted(rows_of(df.toPandas(), df.columns), key=str)


def features(ctx):
    return run(ctx, payments.inflow_health_slice, payments.net_inflow, applications.applicant_count,
               loans.delinquency_rate)


def test_many_dates_equal_union_of_single_dates(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    multi = features(Context.at_dates(src, DATES))
    singles = reduce(DataFrame.unionByName, [features(Context.at(src, d)) for d in DATES])
    assert _rows(multi) == _rows(singles)


def test_per_store_anchors_equal_single_date(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    anchors = src["stores"].select("store_id").distinct().withColumn(AS_OF, F.lit(DATES[1]))
    assert _rows(features(Context.at_anchors(src, anchors))) == _rows(features(Context.at(src, DATES[1])))


def test_rows_after_the_observation_day_change_nothing(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    T = DATES[1]
    base = features(Context.at(src, T))
    later = src["payments"].where(F.col("created_at") > F.lit(dt.datetime(2024, 7, 1)))
    shifted = later.withColumn("created_at", F.col("created_at") - F.expr("INTERVAL 1 HOUR"))
    # Made-up extra rows, all timed after T's midnight.
    extra = shifted.where(F.col("created_at") > F.lit(dt.datetime(2024, 6, 30, 0, 0, 1)))
    grown = src.with_frame("payments", src["payments"].unionByName(extra))
    assert _rows(features(Context.at(grown, T))) == _rows(base)


def test_partitioning_and_row_order_do_not_matter(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    shuffled = src
    for name in ("payments", "applications", "loans", "instalments", "refunds"):
        shuffled = shuffled.with_frame(name, src[name].repartition(7).orderBy(F.rand(seed=3)))
    T = DATES[2]
    assert _rows(features(Context.at(shuffled, T))) == _rows(features(Context.at(src, T)))
