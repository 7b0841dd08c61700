"""Loan, repayment and vintage features.

Loans carry exact repeated rows; counts of loans use distinct ids while
"rows" features count repeats, as each feature states.  Instalments reach a
store through their loan: the schedule is joined to the distinct visible
loans on ``loan_id``, so a repeated loan row never repeats an instalment.
Effective finish ``f`` is the payment time when dated by ``T``, else ``T``;
``delay`` is the floored days from due date to ``f``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arith import floor_days, sum_split
from riskloom.functions.windows import Span, closed, midnight, prior_closed
from riskloom.operators.asof import AS_OF
from riskloom.plans.context import KEY, K, Context
from riskloom.plans.parts import Parts

D5 = (7, 14, 30, 60, 90)


def _nz(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _c(ctx: Context, n: int):
    return closed(ctx.T, Span(n, "d"))


def has_loans(p: Parts) -> Column:
    """A visible loan without the test product (any product type)."""
    return _nz(p.agg("loans", "rows", lambda: F.count(F.lit(1)))) > 0


# ---------------------------------------------------------------------------
# loans
# ---------------------------------------------------------------------------

def _in_c(ctx: Context, n: int) -> Column:
    return ctx.scoped() & _c(ctx, n).rows(F.col("loan_at"))


def _in_pc(ctx: Context, n: int) -> Column:
    return ctx.scoped() & prior_closed(ctx.T, Span(n, "d")).rows(F.col("loan_at"))


def loan_count(ctx: Context, p: Parts) -> list[Column]:
    """Distinct in-scope loans disbursed in ``C(n)``, n of 7 to 90 days."""
    has = has_loans(p)
    return [F.when(has, _nz(p.agg("dloans", f"n_C{n}", lambda: F.count_if(_in_c(ctx, n))))).otherwise(F.lit(-1))
            .cast("bigint").alias(f"loans_{n}d") for n in D5]


def loan_amount(ctx: Context, p: Parts) -> list[Column]:
    """Amount lent in scope in ``C(n)``, each loan once."""
    has = has_loans(p)
    return [F.when(has, _nz(p.agg("dloans", f"a_C{n}", lambda: F.sum(F.when(_in_c(ctx, n), F.col("amount")))))
                   .cast("double")).otherwise(F.lit(-1.0)).alias(f"lent_{n}d") for n in D5]


def _growth(cur: Column, prior: Column) -> Column:
    cur, prior = _nz(cur).cast("double"), _nz(prior).cast("double")
    return F.when(prior > 0, cur / prior - 1).otherwise(F.lit(-99.0))


def loan_growth(ctx: Context, p: Parts) -> list[Column]:
    """In-scope loan rows and amount in ``C(n)`` over the prior period, minus 1."""
    has = has_loans(p)
    amount = F.col("amount")
    counts = [F.when(has, _growth(p.agg("loans", f"n_C{n}", lambda: F.count_if(_in_c(ctx, n))),
                                  p.agg("loans", f"n_PC{n}", lambda: F.count_if(_in_pc(ctx, n)))))
              .otherwise(F.lit(-99.0)).alias(f"count_growth_{n}d") for n in D5]
    amounts = [F.when(has, _growth(p.agg("loans", f"a_C{n}", lambda: F.sum(F.when(_in_c(ctx, n), amount))),
                                   p.agg("loans", f"a_PC{n}", lambda: F.sum(F.when(_in_pc(ctx, n), amount)))))
               .otherwise(F.lit(-99.0)).alias(f"amount_growth_{n}d") for n in D5]
    return counts + amounts


def open_loans(ctx: Context, p: Parts) -> list[Column]:
    """In-scope loans still open at ``T``; 0 without loans."""
    cond = ctx.scoped() & ctx.open_at(F.col("settled_at"))
    return [_nz(p.agg("dloans", "open_scoped", lambda: F.count_if(cond))).cast("bigint").alias("open_loans")]


def open_any(ctx: Context, p: Parts) -> Column:
    """Visible loans of any product type still open at ``T``."""
    return _nz(p.agg("dloans", "open_any", lambda: F.count_if(ctx.open_at(F.col("settled_at")))))


# ---------------------------------------------------------------------------
# instalments
# ---------------------------------------------------------------------------

def visible_instalments(ctx: Context) -> DataFrame:
    """Whole schedules of visible loans, with the loan's store; late finishes masked."""
    return ctx.instalments.select(KEY, "loan_id", "tenor", "due_at", "finished_at", "principal", AS_OF)


def _due_set(ctx: Context, n: int, obs: int) -> Column:
    """``DS(n, obs)``: due in ``[T-n, T-obs]`` and not prepaid more than ``n`` days before ``T``."""
    lo = midnight(F.date_sub(ctx.T, n))
    hi = midnight(F.date_sub(ctx.T, obs))
    return F.col("due_at").between(lo, hi) & (F.col("age_f") <= n)


def _principal(cond: Column) -> Column:
    return sum_split(F.when(cond, F.col("principal_high")), F.when(cond, F.col("principal_low")))


def _ds_sum(ctx: Context, p: Parts, name: str, n: int, obs: int, min_delay: int | None = None,
            late_from: int | None = None) -> Column:
    """Principal of in-scope instalments in ``DS(n, obs)``, optionally with ``delay`` thresholds."""
    def build() -> Column:
        cond = ctx.scoped("loan_type") & _due_set(ctx, n, obs)
        if min_delay is not None:
            cond = cond & (F.col("delay") >= min_delay)
        if late_from is not None:
            cond = cond & (F.col("delay") >= late_from)
        return _principal(cond)

    return p.agg("inst", name, build)


def billed_in(ctx: Context, p: Parts, n: int) -> Column:
    """Principal due in ``C(n)`` on all visible loans."""
    return _nz(p.agg("inst", f"billed{n}", lambda: _principal(_c(ctx, n).rows(F.col("due_at")))))


def principal_due(ctx: Context, p: Parts) -> list[Column]:
    """Principal in ``DS(n, 0)`` of in-scope loans; 0 when empty."""
    return [_nz(_ds_sum(ctx, p, f"due{n}", n, 0)).cast("double").alias(f"due_{n}d") for n in D5]


def _rate(num: Column, den: Column, has: Column) -> Column:
    d = den.cast("double")
    return F.when(has & (_nz(d) > 0), _nz(num).cast("double") / d).otherwise(F.lit(-1.0))


def delinquency_rate(ctx: Context, p: Parts) -> list[Column]:
    """Principal share of the due set paid late, at thresholds (1 day, obs 0) and (4 days, obs 4)."""
    has = has_loans(p)
    out = [_rate(_ds_sum(ctx, p, f"late1_{n}", n, 0, 1), _ds_sum(ctx, p, f"due{n}", n, 0), has)
           .alias(f"late1_{n}d") for n in D5]
    out += [_rate(_ds_sum(ctx, p, f"late4_{n}", n, 4, 4), _ds_sum(ctx, p, f"due4_{n}", n, 4), has)
            .alias(f"late4_{n}d") for n in D5]
    return out


def cure_rate(ctx: Context, p: Parts) -> list[Column]:
    """Among late instalments of the due set, the principal share not reaching 4 or 10 days."""
    has = has_loans(p)
    out = []
    for d in (4, 10):
        for n in (30, 60, 90, 180):
            late = _ds_sum(ctx, p, f"l{d}_{n}", n, d, 1)
            bad = _ds_sum(ctx, p, f"ld{d}_{n}", n, d, 1, d)
            den = late.cast("double")
            out.append(F.when(has & (_nz(den) > 0), 1 - _nz(bad).cast("double") / den)
                       .otherwise(F.lit(-1.0)).alias(f"cure{d}_{n}d"))
    return out


def billed_principal(ctx: Context, p: Parts) -> list[Column]:
    """Principal due in ``C(n)`` on all visible loans, any product type."""
    has = has_loans(p)
    return [F.when(has, billed_in(ctx, p, n).cast("double")).otherwise(F.lit(-1.0)).alias(f"billed_{n}d")
            for n in D5]


# (name, k-th instalment, cohort start a months back, end b months back, product substring)
VINTAGES = (("v1", 1, 3, 9, None), ("v1_cardless", 1, 3, 15, "cardless"),
            ("v1_selfpay", 1, 3, 15, "selfpay"), ("v3a", 3, 5, 11, None), ("v3b", 3, 8, 14, None))


def _kth_instalments(instalments: DataFrame) -> DataFrame:
    """Per loan, ``due_{k}``: the due and finish times of its k-th distinct tenor, for each k of the cohorts."""
    rows = F.collect_list(F.struct("tenor", "due_at", "finished_at"))
    loans = instalments.groupBy("loan_id").agg(rows.alias("rows"), F.sort_array(F.collect_set("tenor")).alias("tenors"))

    def of_tenor(tenor: Column) -> Column:
        return F.filter("rows", lambda row: row["tenor"] == tenor)

    return loans.select("loan_id", *[of_tenor(F.get("tenors", F.lit(k - 1))).alias(f"due_{k}")
                                     for k in sorted({k for _, k, *_ in VINTAGES})])


def _vintage_frame(ctx: Context, dpd: int = 30) -> DataFrame:
    """Per anchor and cohort: open loans, and those whose k-th instalment went ``dpd``+ days late.

    The k-th instalment is the k-th distinct tenor; a tenor repeated with
    different values is bad when any of its rows is.  Each loan's schedule is
    at most a dozen tenors.  It is gathered once per loan before the loan is
    seen from several dates, so that only loans are copied to each date.
    """
    v = dict(ctx.v.vintage_products)
    oldest = midnight(F.trunc(F.add_months(ctx.T, -max(b for _, _, _, b, _ in VINTAGES)), "month"))
    open_loans = ctx.distinct_loans.where(ctx.open_at(F.col("settled_at")) & (F.col("loan_at") >= oldest))
    loans = open_loans.select(*K, "loan_id", "loan_at", "product_type")
    j = loans.join(_kth_instalments(ctx.src["instalments"]), "loan_id", "left")

    def late(row: Column) -> Column:
        finished = F.when(F.to_date(row["finished_at"]) <= ctx.T, row["finished_at"])
        return floor_days(row["due_at"], F.coalesce(finished, midnight(ctx.T))) >= dpd

    aggs = []
    for name, k, a, b, product in VINTAGES:
        lo = midnight(F.trunc(F.add_months(F.col(AS_OF), -b), "month"))
        hi = midnight(F.trunc(F.add_months(F.col(AS_OF), -a), "month"))
        cohort = (F.col("loan_at") >= lo) & (F.col("loan_at") < hi)
        if product:
            cohort = cohort & F.coalesce(F.col("product_type").contains(v.get(product, product)),
                                         F.lit(False))
        bad = cohort & F.coalesce(F.exists(f"due_{k}", late), F.lit(False))
        aggs += [F.count_if(cohort).alias(f"vn_{name}"), F.count_if(bad).alias(f"vb_{name}")]
    return j.groupBy(*K).agg(*aggs)


def vintage_bad_rate(ctx: Context, p: Parts) -> list[Column]:
    """Share of a monthly cohort of open loans whose k-th instalment went 30+ days late."""
    p.frame("vintage", lambda: _vintage_frame(ctx))
    has = has_loans(p)
    out = []
    for name, *_ in VINTAGES:
        n, b = _nz(F.col(f"vn_{name}")), _nz(F.col(f"vb_{name}"))
        v_ = F.when(n > 0, b.cast("double") / n).otherwise(F.lit(0.0))
        out.append(F.when(has, v_).otherwise(F.lit(-1.0)).alias(name))
    return out


def activity_means(ctx: Context, partner_prefix: str = "DDG") -> DataFrame:
    """Mean number and amount of loans per active day and per active month, partner channels left out.

    Loans are summed up by day first, so a busy store's rows stay spread.
    """
    loans = ctx.src["loans"].where(~F.col("product_code").startswith(partner_prefix))
    once = ctx.cut(loans, "loan_at").select(*K, "loan_id", "loan_at", "amount").distinct()
    days = once.groupBy(*K, F.to_date("loan_at").alias("day")).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    count, amount = F.sum("n").cast("double"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double")
    months = F.count_distinct(F.trunc("day", "month"))
    return ctx.finish(days.groupBy(*K).agg(
        (count / F.count("*")).alias("daily_loans"), (amount / F.count("*")).alias("daily_amount"),
        (count / months).alias("monthly_loans"), (amount / months).alias("monthly_amount")))
