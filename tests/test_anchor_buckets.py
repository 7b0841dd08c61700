"""Daily payment buckets attached to several anchors equal the raw rows cut at each anchor."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from riskloom.functions.arith import split_amount, sum_split
from riskloom.operators.asof import AS_OF
from riskloom.operators.rollups import day_buckets, entity_flags, packed_flags
from riskloom.plans import applications, loans, payments
from riskloom.plans.context import K, Context
from riskloom.plans.parts import run
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.vocabulary import DEFAULT
from tests.fixtures import empty_sources, payment, refund, store, ts

DATES = (dt.date(2024, 3, 15), dt.date(2024, 3, 31))

# Made-up payments around the anchors: exactly midnight of an anchor day
# (visible there), later on that day (not visible), a NULL amount, a failed
# row and a row after every anchor.
ROWS = [
    payment("o1", "s1", "2024-03-14 10:00:00", 100),
    payment("o2", "s1", "2024-03-15 00:00:00", 20),
    payment("o3", "s1", "2024-03-15 08:00:00", 999),
    payment("o4", "s1", "2024-03-31 00:00:00", None),
    payment("o5", "s1", "2024-03-31 23:59:59", 7),
    payment("o6", "s2", "2024-03-15 00:00:00", 5, "F"),
    payment("o7", "s2", "2024-03-20 12:00:00", 40),
    payment("o8", "s2", "2024-04-02 12:00:00", 1),
]


def _direct(ctx: Context):
    amount = F.col("amount")
    return day_buckets(ctx.payments, K, "created_at", {
        "amt": amount, "cnt": F.when(amount.isNotNull(), F.lit(1)).otherwise(F.lit(0)), "sq": amount * amount})


def _visible(df):
    """All buckets as comparable tuples."""
    cols = ["store_id", AS_OF, "day", "n_mid", "n_rest", "amt_mid", "amt_rest", "cnt_mid", "cnt_rest",
            "sq_mid", "sq_rest"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_later_payment_on_the_anchor_day_changes_no_feature(spark):
    """Made-up store paid on two days, once more later on its anchor day."""
    rows = [payment("a", "s1", "2024-03-10 10:00:00", 30), payment("b", "s1", "2024-02-10 10:00:00", 10)]
    late = payment("c", "s1", "2024-03-15 08:00:00", 999)
    anchors = spark.createDataFrame([("s1", DATES[0])], ["store_id", AS_OF])
    found = []
    for table in (rows, rows + [late]):
        src = empty_sources(spark, stores=[store("s1")], payments=table)
        for ctx in (Context.at(src, DATES[0]), Context.at_anchors(src, anchors), Context.at_dates(src, DATES)):
            for feature in (payments.active_period_means, payments.monthly_coverage, payments.monthly_mean_drift):
                found.append((feature.__name__, run(ctx, feature).where("as_of = '2024-03-15'").first().asDict()))
    for name in {n for n, _ in found}:
        first, *others = [v for n, v in found if n == name]
        assert all(o == first for o in others), name


def test_date_list_buckets_equal_raw_cut(spark):
    src = empty_sources(spark, stores=[store("s1"), store("s2")], payments=ROWS)
    ctx = Context.at_dates(src, DATES)
    assert _visible(ctx.payment_days) == _visible(_direct(ctx))


def test_per_store_buckets_equal_raw_cut(spark):
    src = empty_sources(spark, stores=[store("s1"), store("s2")], payments=ROWS)
    anchors = spark.createDataFrame([("s1", DATES[0]), ("s2", DATES[1]), ("s2", DATES[0])], ["store_id", AS_OF])
    ctx = Context.at_anchors(src, anchors)
    got = ctx.payment_days
    assert _visible(got) == _visible(_direct(ctx))
    on_day = got.where("store_id = 's1' AND day = as_of").first()
    assert (on_day.n_mid, on_day.n_rest, float(on_day.amt_mid), float(on_day.amt_rest)) == (1, 0, 20.0, 0.0)


def test_net_inflow_at_several_dates_equals_single_dates(spark):
    """Made-up orders: refunded before, between and after the dates, in parts, and never; one without a number."""
    payments_ = ROWS + [payment("o9", "s1", "2024-03-01 09:00:00", 20000), payment(None, "s1", "2024-03-02 09:00:00", 3),
                        payment("o1", "s2", "2024-03-14 10:00:00", 11)]
    refunds = [refund("o1", "s1", "2024-03-14 12:00:00", 30), refund("o1", "s1", "2024-03-20 12:00:00", 50),
               refund("o9", "s1", "2024-03-16 00:00:00", 10000), refund("o7", "s2", "2024-04-01 12:00:00", 40),
               refund("o2", "s1", "2024-03-15 00:00:00", 20, status="F"), refund(None, "s1", "2024-03-03 09:00:00", 3)]
    src = empty_sources(spark, stores=[store("s1"), store("s2")], payments=payments_, refunds=refunds)
    features = (payments.net_inflow, payments.net_inflow_non_round, payments.daily_mean_vs_lifetime,
                payments.payment_order_growth)
    alone = sorted(tuple(r) for d in DATES for r in run(Context.at(src, d), *features).collect())
    anchors = spark.createDataFrame([(s, d) for s in ("s1", "s2") for d in DATES], ["store_id", AS_OF])
    for ctx in (Context.at_dates(src, DATES), Context.at_anchors(src, anchors)):
        assert sorted(tuple(r) for r in run(ctx, *features).collect()) == alone
    first = next(r for r in run(Context.at(src, DATES[0]), payments.net_inflow).collect() if r.store_id == "s1")
    assert first.net_inflow_3m == 100 - 30 + 20 + 20000 + 3


def test_only_refunded_orders_are_copied_to_each_date(spark):
    """Made-up store with 200 payments a day, one of them refunded, seen from 12 months."""
    rows = [payment(f"o{i}", "s1", "2023-01-05 10:00:00", 10) for i in range(200)]
    src = empty_sources(spark, stores=[store("s1")], payments=rows, refunds=[refund("o7", "s1", "2023-01-06 10:00:00", 4)])
    anchors = spark.createDataFrame([("s1", dt.date(2023, m, 28)) for m in range(1, 13)], ["store_id", AS_OF])
    days = Context.at_anchors(src, anchors).net_days.groupBy(AS_OF, "n_rest").agg(F.sum("net_rest").alias("net"))
    assert {(r.n_rest, float(r.net)) for r in days.collect()} == {(199, 1990.0), (1, 6.0)}


def test_old_applications_count_as_history_at_every_date(spark):
    """Made-up applications: one years before the dates, one between them."""
    columns = [c.split()[0] for c in SCHEMAS["applications"].split(", ")]
    old, new = ({"app_id": a, "store_id": "s1", "customer_id": a, "applied_at": ts(t), "product_code": "P",
                 "status": DEFAULT.decided_statuses[0], "product_type": DEFAULT.scoped_type_prefixes[0]}
                for a, t in (("a1", "2020-01-01 10:00:00"), ("a2", "2024-03-20 10:00:00")))
    src = empty_sources(spark, stores=[store("s1"), store("s2")],
                        applications=[tuple(r.get(c) for c in columns) for r in (old, new)])
    anchors = spark.createDataFrame([(s, d) for s in ("s1", "s2") for d in DATES], ["store_id", AS_OF])
    features = (applications.applicant_count, applications.days_since_first, applications.approval_rate)
    alone = sorted(tuple(r) for d in DATES for r in run(Context.at(src, d), *features).collect())
    assert sorted(tuple(r) for r in run(Context.at_anchors(src, anchors), *features).collect()) == alone
    found = {(r.store_id, r.as_of): (r.applicants_90d, r.days_since_first)
             for r in run(Context.at_dates(src, DATES), *features[:2]).collect()}
    assert found == {("s1", DATES[0]): (0, 1534), ("s1", DATES[1]): (1, 1550),
                     ("s2", DATES[0]): (-1, -1), ("s2", DATES[1]): (-1, -1)}


def test_rolling_sums_need_no_rows_for_days_without_payments(spark):
    """Made-up payments with gaps, a correction below zero and a midnight at the window's start."""
    paid = {"2023-12-31 00:00:00": 50, "2024-01-05 09:00:00": 70, "2024-01-09 09:00:00": -30,
            "2024-02-01 09:00:00": 5, "2024-02-02 09:00:00": 6, "2024-03-20 09:00:00": 40, "2024-03-31 00:00:00": 1}
    rows = [payment(f"o{i}", "s1", when, amount) for i, (when, amount) in enumerate(paid.items())]
    ctx = Context.at(empty_sources(spark, stores=[store("s1")], payments=rows), "2024-03-31")
    pairs = (("1m", 1, ("max", "min")), ("1m", 3, ("max", "min")), ("3m", 7, ("max", "min")))
    frame = payments.rolling_frame(ctx, pairs)
    found = frame.first().asDict()
    for months, k, _ in pairs:
        start = ts({"1m": "2024-02-29", "3m": "2023-12-31"}[months])
        totals = {ts(when).date(): amount for when, amount in paid.items() if ts(when) > start}
        days = [min(totals) + dt.timedelta(i) for i in range((max(totals) - min(totals)).days + 1)]
        sums = [sum(totals.get(d - dt.timedelta(i), 0) for i in range(k)) for d in days]
        assert (found[f"ext_max_{months}_{k}"], found[f"ext_min_{months}_{k}"]) == (max(sums), min(sums))
    assert "Generate" not in frame._jdf.queryExecution().optimizedPlan().toString()


def test_wide_rows_are_evaluated_in_many_tasks(spark):
    src = empty_sources(spark, stores=[store(f"s{i}") for i in range(50)], payments=ROWS)
    found = run(Context.at(src, DATES[0], materialize=True), payments.payment_count)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_of_one_date_are_evaluated_in_many_tasks_after_sorted_joins(spark):
    src = empty_sources(spark, stores=[store("a"), store("b")], payments=[payment("o1", "a", "2024-09-01 10:00", 5)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = run(Context.at(src, materialize=True), payments.payment_count)
        assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert {r["store_id"]: r["payments_1m"] for r in found.collect()} == {"a": 1, "b": -1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_of_an_anchor_lie_together_before_their_aggregates(spark):
    """Made-up stores with a payment on each of 40 days, seen from one date and from two."""
    start = ts("2024-02-01 10:00:00")
    rows = [payment(f"{s}{i}", s, str(start + dt.timedelta(i)), 10) for s in ("s1", "s2", "s3") for i in range(40)]
    src = empty_sources(spark, stores=[store("s1"), store("s2"), store("s3")], payments=rows)
    anchors = spark.createDataFrame([(s, d) for s in ("s1", "s2", "s3") for d in DATES], ["store_id", AS_OF])
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for ctx in (Context.at(src, DATES[0], materialize=True), Context.at_anchors(src, anchors, materialize=True)):
            for days in (ctx.payment_days, ctx.net_days):
                parts = days.select(*K, F.spark_partition_id().alias("part")).distinct().groupBy(*K).count()
                assert [r["count"] for r in parts.collect()] == [1] * ctx.anchors.frame.count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_sums_of_split_amounts_are_exact(spark):
    top = Decimal("9999999999999999.99")
    groups = {"large": [top] * 3, "mixed": [top, -top, Decimal("-0.01"), None], "low": [-top, Decimal("0.98")],
              "plain": [Decimal("12345678.90"), Decimal("-10000000.00")], "none": [None, None]}
    rows = spark.createDataFrame([(g, a) for g, own in groups.items() for a in own], "name string, amount decimal(18,2)")
    high, low = split_amount(F.col("amount"))
    found = {r["name"]: r["total"] for r in rows.groupBy("name").agg(sum_split(high, low).alias("total")).collect()}
    assert found == {g: sum(a for a in own if a is not None) if any(own) else None for g, own in groups.items()}


def test_many_flags_share_a_few_columns(spark):
    """40 flags, each set by the rows of its own number; a NULL condition sets none."""
    rows = spark.createDataFrame([("s", "a", 0), ("s", "a", 17), ("s", "b", 39), ("s", "b", None), ("s", None, 3)],
                                 "store string, customer string, n int")
    flags, most = {f"f{i}": F.col("n") == i for i in range(40)}, {"most": F.col("n")}
    assert len(packed_flags(rows, ["store"], "customer", flags, most).columns) == 6
    found = {r["customer"]: r for r in entity_flags(rows, ["store"], "customer", flags, most).collect()}
    assert {c: [i for i in range(40) if r[f"f{i}"]] for c, r in found.items()} == {"a": [0, 17], "b": [39]}
    assert {c: r["most"] for c, r in found.items()} == {"a": 17, "b": 39}


def test_schedules_are_not_copied_to_each_date(spark):
    src = empty_sources(spark, stores=[store("s1")])
    anchors = spark.createDataFrame([("s1", d) for d in DATES], ["store_id", AS_OF])
    plan = loans._vintage_frame(Context.at_anchors(src, anchors))._jdf.queryExecution().optimizedPlan().toString()
    assert "tenor" in plan and not re.search(r"Aggregate \[[^\]]*as_of[^\]]*tenor", plan)
