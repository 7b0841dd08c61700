"""Patterns over a store's or an applicant's whole history: peaks, bursts and sequences of events.

Also payment sizes and shared applicants, answered from saved summaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators import summaries
from riskloom.operators.timeline import latest_before, peak_overlap
from riskloom.plans.context import KEY
from riskloom.plans.events import counting_complaints
from riskloom.sources.tables import Sources
from riskloom.sources.vocabulary import DEFAULT

SCORES = [f"score_{i}" for i in range(1, 9)]


def not_test(column: str = "product_code"):
    """Rows of any product but the internal test one; a NULL product is dropped."""
    return F.col(column) != DEFAULT.test_product_code


def score_before_application(sources: Sources) -> DataFrame:
    """Each application with its applicant's newest scores known before it, from any store."""
    applications = sources["applications"].select("app_id", KEY, "customer_id", "applied_at").distinct()
    owners = applications.where("customer_id is not null").select("app_id", "customer_id")
    scores = sources["scores"].join(owners, "app_id")
    found = latest_before(applications, scores, "customer_id", "applied_at", "scored_at", *SCORES)
    return found.select("app_id", KEY, "applied_at", "found.*")


def _all_stores(sources: Sources, peaks: DataFrame, count: str) -> DataFrame:
    none = F.lit(0).cast("decimal(28,2)")
    return sources["stores"].select(KEY).distinct().join(peaks, KEY, "left").select(
        KEY, F.coalesce("peak_amount", none).alias("peak_amount"), "peak_at",
        F.coalesce("open", F.lit(0)).cast("bigint").alias(count))


def peak_open_exposure(sources: Sources) -> DataFrame:
    """The largest amount each store ever had lent at once, when that was first so, and over how many loans."""
    loans = sources["loans"].where(not_test()).select("loan_id", KEY, "loan_at", "settled_at", "amount").distinct()
    peaks = peak_overlap(loans, KEY, "loan_at", "settled_at", "amount").where("peak_amount > 0")
    return _all_stores(sources, peaks, "open_loans")


def peak_refunds(sources: Sources, hours: int = 24) -> DataFrame:
    """The most each store refunded within ``hours`` up to a refund, when that span ended, and over how many refunds."""
    refunds = sources["refunds"].where(F.col("status") == DEFAULT.success_status).select(
        KEY, "created_at", (F.col("created_at") + F.expr(f"interval {int(hours)} hours")).alias("forgotten_at"), "amount")
    return _all_stores(sources, peak_overlap(refunds, KEY, "created_at", "forgotten_at", "amount", at_starts=True), "refunds")


def application_bursts(sources: Sources, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` applications at a store, each less than an hour after the one before.

    Applications of one clock hour always belong to one run, so hours are summed up first and only
    they are put in order; a busy store's rows stay spread.
    """
    applications = sources["applications"].where(not_test()).select(
        "app_id", KEY, "customer_id", "applied_at", "amount").distinct()
    hour = F.date_trunc("hour", F.col("applied_at")).cast("timestamp_ntz").alias("hour")
    people = applications.groupBy(KEY, hour, "customer_id").agg(
        F.min("applied_at").alias("first"), F.max("applied_at").alias("last"), F.count("*").alias("n"),
        F.sum("amount").alias("amount"))
    hours = people.groupBy(KEY, "hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    order = Window.partitionBy(KEY).orderBy("hour")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) >= F.expr("interval 1 hour"), F.lit(True))
    started = F.max(F.when(F.col("starts"), F.col("first"))).over(order)
    runs = hours.withColumn("starts", starts).withColumn("started_at", started)
    bursts = runs.groupBy(KEY, "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("applications"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")).where(F.col("applications") >= least)
    applicants = (people.where("customer_id is not null").join(runs.select(KEY, "hour", "started_at"), [KEY, "hour"])
                  .select(KEY, "started_at", "customer_id").distinct()
                  .groupBy(KEY, "started_at").agg(F.count("*").alias("applicants")))
    return bursts.join(applicants, [KEY, "started_at"], "left").select(
        KEY, "started_at", "ended_at", "applications", F.coalesce("applicants", F.lit(0)).alias("applicants"), "amount")


def trouble_sequences(sources: Sources, days: int = 60) -> DataFrame:
    """Fraud cases that came after a freeze which came after a complaint, all at one store within ``days``."""
    fraud = reduce(lambda a, w: a | F.col("finding").contains(w), DEFAULT.fraud_findings, F.lit(False))
    other = F.col("product_group") != DEFAULT.test_product_code
    cases = sources["investigations"].where(other & fraud & F.col("closed_at").isNotNull()).select(
        "case_id", KEY, "closed_at").distinct()
    freezes = sources["freezes"].where((F.col("scope") == DEFAULT.store_scope) | ((F.col("scope") == DEFAULT.order_scope) & other))
    complaints = counting_complaints(sources, DEFAULT).withColumnRenamed("created_at", "complained_at")
    frozen = latest_before(cases, freezes, KEY, "closed_at", "frozen_at").where("found is not null").select(
        "case_id", KEY, "closed_at", "found.frozen_at")
    found = latest_before(frozen, complaints, KEY, "frozen_at", "complained_at")
    return found.select("case_id", KEY, "found.complained_at", "frozen_at", "closed_at").where(
        F.col("complained_at") >= F.col("closed_at") - F.expr(f"interval {int(days) * 24} hours"))


def rejection_cube(sources: Sources) -> DataFrame:
    """Rejection rates by industry, product and month with all subtotals.

    Applications are first counted by all three, so that the subtotals multiply a small table.
    """
    applications = sources["applications"].where(not_test() & F.col("status").isin(*DEFAULT.decided_statuses)).select(
        "app_id", "industry_l2", "product_type", F.date_format("applied_at", "yyyy-MM").alias("month"), "status").distinct()
    counts = applications.groupBy("industry_l2", "product_type", "month").agg(
        F.count("*").alias("decided"), F.count_if(F.col("status") == DEFAULT.rejected_status).alias("rejected"))
    decided, rejected = F.sum("decided"), F.sum("rejected")
    return counts.cube("industry_l2", "product_type", "month").agg(
        F.grouping_id().cast("int").alias("level"), decided.alias("decided"), rejected.alias("rejected"),
        (rejected / decided).alias("rejection_rate")).select(
        "level", "industry_l2", "product_type", "month", "decided", "rejected", "rejection_rate")


# -- answers from saved summaries ---------------------------------------------------

def add_payment_sizes(payments: DataFrame, stores: DataFrame, target: str, load: str) -> None:
    """Add the sizes of successful payments to the summaries per industry and day in ``target``."""
    industries = stores.select(KEY, F.nullif("industry_l2", F.lit("")).alias("industry_l2")).distinct()
    paid = payments.where((F.col("status") == DEFAULT.success_status) & F.col("amount").isNotNull()).select(
        KEY, "created_at", "amount")
    summaries.add_load(paid.join(industries, KEY, "left"),
                       {"industry_l2": F.col("industry_l2"), "day": F.to_date("created_at")},
                       summaries.value_summaries("amount"), target, load)


def payment_sizes(table: DataFrame, as_of, days=(7, 30, 90, 360)) -> DataFrame:
    """Number, median and 95th percentile of payments per industry and window, from the summaries alone."""
    return summaries.window_quantiles(table, "industry_l2", "day", as_of, days, median=0.5, p95=0.95).withColumnRenamed(
        "n", "payments")


def add_applicants(applications: DataFrame, target: str, load: str) -> None:
    """Add the applicants of decided applications to the summaries per store and month in ``target``."""
    scoped = reduce(lambda a, p: a | F.col("product_type").startswith(p), DEFAULT.scoped_type_prefixes, F.lit(False))
    decided = applications.where(not_test() & scoped & F.col("status").isin(*DEFAULT.decided_statuses)
                                 & F.col("customer_id").isNotNull())
    summaries.add_load(decided, {KEY: F.col(KEY), "month": F.trunc("applied_at", "month")},
                       [summaries.entity_summary("customer_id")], target, load)


def returning_applicants(table: DataFrame, stores: DataFrame, earlier=("2024-04-01", "2024-06-01"),
                         later=("2024-07-01", "2024-09-01")) -> DataFrame:
    """Applicants each store had in two periods and in both, from the summaries alone."""
    found = summaries.shared_between(table, KEY, "month", earlier, later)
    return stores.select(KEY).distinct().join(found, KEY, "left").select(
        KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in (
            ("earlier", "earlier_applicants"), ("later", "later_applicants"), ("both", "in_both"))])
