"""Store profile, family gates, visible row counts and backtest anchors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.asof import AS_OF
from riskloom.plans.context import KEY, K, Context
from riskloom.plans.parts import Parts

PROFILE_COLUMNS = ("name", "industry_l1", "industry_l2", "business_loan_flag", "staff",
                   "profit_grade", "delinquency_grade")


def whole_years(start: Column, end: Column) -> Column:
    """Signed whole calendar years from date ``start`` to date ``end``, truncated toward zero.

    Take the month-index difference, step it one toward zero when adding it
    to ``start`` (clamped at month end) overshoots ``end``, then divide by 12.
    """
    m = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    landed = F.add_months(start, m)
    m = (F.when((m > 0) & (landed > end), m - 1)
         .when((m < 0) & (landed < end), m + 1)
         .otherwise(m))
    return F.when(m >= 0, F.floor(m / 12)).otherwise(-F.floor(-m / 12)).cast("int")


def store_profile(ctx: Context) -> DataFrame:
    """Profile columns per store and signed whole years from ``T`` to the licence end."""
    stores = ctx.src["stores"].dropDuplicates([KEY])
    base = ctx.anchors.frame.join(stores, KEY, "left")
    years = whole_years(F.col(AS_OF), F.to_date("business_end"))
    return base.select(*K, *PROFILE_COLUMNS, years.alias("years_to_end"))


def family_flags(ctx: Context, p: Parts) -> list[Column]:
    """Which feature families a store gets: payment, credit, and the resulting field count."""
    from riskloom.plans.applications import first_application
    from riskloom.plans.loans import has_loans
    from riskloom.plans.payments import has_payments, has_refunds
    apps = first_application(ctx, p, "first_counted").isNotNull()
    pay = F.when(has_payments(p) | has_refunds(p), 1).otherwise(0).cast("int")
    credit = F.when(apps | has_loans(p), 1).otherwise(0).cast("int")
    return [pay.alias("payment_family"), credit.alias("credit_family"),
            (F.lit(15) + F.lit(102) * pay + F.lit(174) * credit).cast("int").alias("field_count")]


def point_in_time_counts(ctx: Context) -> DataFrame:
    """Rows visible per source and store at ``T``, without status or product filters."""
    src = ctx.src

    def count(df: DataFrame, time_col: str, name: str) -> DataFrame:
        rows = ctx.cut(df.where(F.col(time_col).isNotNull()), time_col)
        return rows.groupBy(K).agg(F.count(F.lit(1)).alias(name))

    apps = src["applications"].select("app_id", KEY).distinct()
    complaints = src["complaints"].join(apps, "app_id", "inner")
    parts = [count(src["payments"], "created_at", "payments"),
             count(src["refunds"], "updated_at", "refunds"),
             count(src["applications"], "applied_at", "applications"),
             count(src["loans"], "loan_at", "loans"),
             count(src["freezes"], "frozen_at", "freezes"),
             count(complaints, "created_at", "complaints"),
             count(src["collections"], "entered_at", "collections"),
             count(src["investigations"], "closed_at", "investigations")]
    base = ctx.finish(*parts)
    names = ["payments", "refunds", "applications", "loans", "freezes", "complaints",
             "collections", "investigations"]
    return base.select(*K, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


# ---------------------------------------------------------------------------
# backtest anchors
# ---------------------------------------------------------------------------

def first_bad_month(performance: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Each store's first month with ``bad_rate >= threshold``, as that month's last day."""
    month = F.try_to_date(F.col("month"), "yyyyMM")
    bad = performance.where(F.col("bad_rate").isNotNull() & (F.col("bad_rate") >= threshold)
                            & month.isNotNull())
    return bad.groupBy(KEY).agg(F.last_day(F.min(month)).alias(AS_OF))


def first_fraud_verdict(investigations: DataFrame, vocab) -> DataFrame:
    """Each store's earliest concluded fraud verdict date, suspicion excluded."""
    v = F.col("verdict")
    hit = reduce(lambda a, w: a | v.contains(w), vocab.fraud_verdicts, F.lit(False))
    miss = reduce(lambda a, w: a | v.contains(w), vocab.excluded_verdicts, F.lit(False))
    ok = F.coalesce(hit & ~miss, F.lit(False)) & F.col("concluded_at").isNotNull()
    return (investigations.where(ok).groupBy(KEY)
            .agg(F.min(F.to_date("concluded_at")).alias(AS_OF)))


def case_history(sources, as_of, vocab) -> DataFrame:
    """Keyword purchases, fraud cases and first fraud verdict per store, by the match words of ``vocab``."""
    from riskloom.plans.applications import keyword_high_ticket_share
    from riskloom.plans.events import fraud_case_count
    from riskloom.plans.parts import run
    found = run(Context.at(sources, as_of, vocab), keyword_high_ticket_share, fraud_case_count)
    verdicts = first_fraud_verdict(sources["investigations"], vocab).withColumnRenamed(AS_OF, "first_verdict")
    return found.join(verdicts, KEY, "left").select(KEY, "keyword_share_30d", "fraud_cases_360d", "first_verdict")
