"""Payment-flow features: inflow, refunds, quiet days, growth, rolling extremes.

Sources are successful payments (status exactly the success code) visible at
``T`` and settled refunds.  Almost everything is an aggregate over the shared
daily rollup (``pay_days`` / ``net_days``), one small row per store and day
produced after map-side partial aggregation; all windows of all payment
features become columns of one aggregation over it.

Fallbacks: ``-1`` when the store has no visible source rows, ``0`` for an
empty window, unless a feature states otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as SparkWindow
from pyspark.sql import functions as F

from riskloom.functions.arith import ratio, sum_split
from riskloom.functions.windows import (Span, Window, closed, prior_trailing, spans,
                                        trailing)
from riskloom.operators.asof import AS_OF
from riskloom.operators.rollups import DAY
from riskloom.plans.context import KEY, K, Context
from riskloom.plans.parts import Parts, run


def AS() -> Column:
    return F.col(AS_OF)


def D() -> Column:
    return F.col(DAY)


def _nz(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _bucket(w: Window, name: str) -> Column:
    return w.day_total(D(), F.col(f"{name}_mid"), F.col(f"{name}_rest"))


def _total(w: Window, name: str) -> Column:
    """Sum of a bucket's amounts in the window."""
    return sum_split(_bucket(w, f"{name}_high"), _bucket(w, f"{name}_low"))


def _whole_days(name: str) -> Column:
    """Sum of a bucket's amounts over all days."""
    return sum_split(*[F.col(f"{name}_{part}_mid") + F.col(f"{name}_{part}_rest") for part in ("high", "low")])


def _rows_in(w: Window) -> Column:
    return w.day_total(D(), F.col("n_mid"), F.col("n_rest"))


def _fallback(has: Column, value: Column, missing=-1) -> Column:
    return F.when(has, value).otherwise(F.lit(missing))


# -- named aggregates over the daily rollups ---------------------------------

def _win(kind: str, label: str) -> Window:
    s = Span.parse(label)
    return {"W": trailing, "C": closed, "PW": prior_trailing}[kind](AS(), s)


def has_payments(p: Parts) -> Column:
    """Whether the store has any visible successful payment."""
    return _nz(p.agg("pay_days", "rows", lambda: F.sum(F.col("n_mid") + F.col("n_rest")))) > 0


def rows_in(p: Parts, kind: str, label: str) -> Column:
    return _nz(p.agg("pay_days", f"n_{kind}{label}", lambda: F.sum(_rows_in(_win(kind, label)))))


def amount_in(p: Parts, kind: str, label: str) -> Column:
    return _nz(p.agg("pay_days", f"a_{kind}{label}", lambda: _total(_win(kind, label), "amt")))


def dates_with(p: Parts, label: str, test: str, threshold: float = 0) -> Column:
    """Dates whose in-window value passes ``test``: 'any' row, total 'pos' (> 0) or 'ge' threshold."""
    def build() -> Column:
        w = _win("W", label)
        cond = {"any": lambda: _rows_in(w) > 0, "pos": lambda: _bucket(w, "amt") > 0,
                "ge": lambda: _bucket(w, "amt") >= threshold}[test]()
        return F.count_if(cond)

    name = f"d{test}{'' if test != 'ge' else int(threshold)}_{label}"
    return _nz(p.agg("pay_days", name, build))


def days_of(label: str) -> Column:
    return Span.parse(label).days(AS())


# ---------------------------------------------------------------------------
# quiet days
# ---------------------------------------------------------------------------

def _quiet(p: Parts, prefix: str, labels, test: str, threshold: float = 0) -> list[Column]:
    has = has_payments(p)
    return [_fallback(has, days_of(lab) - dates_with(p, lab, test, threshold)).cast("bigint")
            .alias(f"{prefix}_{lab}") for lab in labels]


def inactive_days(ctx: Context, p: Parts) -> list[Column]:
    """``days(n)`` minus the dates with any successful payment in ``W(n)``; 1 and 3 months."""
    return _quiet(p, "inactive_days", ["1m", "3m"], "any")


def zero_inflow_days(ctx: Context, p: Parts) -> list[Column]:
    """``days(n)`` minus the dates whose in-window total is above 0; 7d, 14d, 1m, 3m."""
    return _quiet(p, "zero_inflow_days", ["7d", "14d", "1m", "3m"], "pos")


def low_inflow_days(ctx: Context, p: Parts, threshold: float = 1000) -> list[Column]:
    """``days(n)`` minus the dates whose in-window total reaches 1000; 1 to 12 months."""
    return _quiet(p, "low_inflow_days", ["1m", "3m", "6m", "12m"], "ge", threshold)


# ---------------------------------------------------------------------------
# gross sums, counts, means and growth
# ---------------------------------------------------------------------------

def payment_count(ctx: Context, p: Parts) -> list[Column]:
    """Successful payment rows in ``W(n)``, n of 1, 3, 6, 12 months."""
    has = has_payments(p)
    return [_fallback(has, rows_in(p, "W", lab)).cast("bigint").alias(f"payments_{lab}")
            for lab in ("1m", "3m", "6m", "12m")]


def calendar_daily_mean(ctx: Context, p: Parts) -> list[Column]:
    """Gross inflow in ``W(n)`` per calendar day of the span; 1, 3, 12 months."""
    has = has_payments(p)
    return [_fallback(has, amount_in(p, "W", lab).cast("double") / days_of(lab)).cast("double")
            .alias(f"daily_mean_{lab}") for lab in ("1m", "3m", "12m")]


def payment_amount_growth(ctx: Context, p: Parts) -> list[Column]:
    """``(W - PW) / PW`` of gross inflow; 7 days, 1 and 3 months."""
    has = has_payments(p)
    out = []
    for lab in ("7d", "1m", "3m"):
        c, pr = amount_in(p, "W", lab), amount_in(p, "PW", lab)
        ok = has & (rows_in(p, "W", lab) > 0) & (rows_in(p, "PW", lab) > 0)
        out.append(F.when(ok, ratio(c - pr, pr)).alias(f"amount_growth_{lab}"))
    return out


def _monthly_means(p: Parts) -> tuple[Column, Column]:
    """Lifetime mean monthly gross inflow ``a`` and the same up to ``T - 1 month`` ``b``."""
    cut = Span(1, "m").back(AS())
    month = F.trunc(D(), "month")
    before = (D() < cut) | ((D() == cut) & (F.col("n_mid") > 0))
    sum_all = p.agg("pay_days", "sum_all", lambda: _whole_days("amt"))
    m0 = p.agg("pay_days", "m0", lambda: F.min(month))
    m1 = p.agg("pay_days", "m1", lambda: F.max(month))
    sum_b = p.agg("pay_days", "sum_b", lambda: sum_split(*[
        F.when(D() < cut, F.col(f"amt_{part}_mid") + F.col(f"amt_{part}_rest")).when(D() == cut, F.col(f"amt_{part}_mid"))
        for part in ("high", "low")]))
    m1_b = p.agg("pay_days", "m1_b", lambda: F.max(F.when(before, month)))
    rows_b = p.agg("pay_days", "rows_b", lambda: F.sum(F.when(D() < cut, F.col("n_mid") + F.col("n_rest"))
                                               .when(D() == cut, F.col("n_mid"))))
    a = sum_all.cast("double") / (F.months_between(m1, m0).cast("int") + 1)
    b = F.when(_nz(rows_b) > 0, _nz(sum_b).cast("double") / (F.months_between(m1_b, m0).cast("int") + 1))
    return a, b


def monthly_mean_drift(ctx: Context, p: Parts) -> list[Column]:
    """``(a - b) / b`` of lifetime mean monthly inflow with and without the last month."""
    a, b = _monthly_means(p)
    return [F.when(a.isNotNull() & b.isNotNull(), ratio(a - b, b)).alias("monthly_mean_drift")]


def _active_frame(ctx: Context) -> DataFrame:
    days = ctx.payment_days
    return days.groupBy(*K).agg(F.count_distinct(F.trunc(D(), "month")).alias("pay_active_months"))


def active_period_means(ctx: Context, p: Parts) -> list[Column]:
    """Successful payment count and amount per active day and per active month."""
    rows = p.agg("pay_days", "rows", lambda: F.sum(F.col("n_mid") + F.col("n_rest")))
    amt = p.agg("pay_days", "sum_all", lambda: _whole_days("amt"))
    active_days = p.agg("pay_days", "active_days", lambda: F.count(F.lit(1)))
    p.frame("pay_active_months", lambda: _active_frame(ctx))
    months = F.col("pay_active_months")
    has = _nz(rows) > 0
    r, a = rows.cast("double"), amt.cast("double")
    return [F.when(has, r / active_days).alias("daily_count"),
            F.when(has, a / active_days).alias("daily_amount"),
            F.when(has, r / months).alias("monthly_count"),
            F.when(has, a / months).alias("monthly_amount")]


def amount_variance(ctx: Context, p: Parts, labels=("3d", "7d", "1m", "3m"),
                    prefix="variance") -> list[Column]:
    """Population variance of single successful amounts in ``C(n)``.

    Computed from exact decimal sums and sums of squares on the daily rollup:
    ``(n * sum(x^2) - sum(x)^2) / n^2``.
    """
    has = has_payments(p)
    out = []
    for lab in labels:
        w = _win("C", lab)
        c = _nz(p.agg("pay_days", f"c_C{lab}", lambda: F.sum(_bucket(w, "cnt"))))
        a = p.agg("pay_days", f"a_C{lab}", lambda: _total(w, "amt"))
        q = p.agg("pay_days", f"q_C{lab}", lambda: F.sum(_bucket(w, "sq")))
        num = (c.cast("decimal(20,0)") * q - a * a).cast("double")
        var = num / (c.cast("double") * c.cast("double"))
        out.append(_fallback(has & (c > 0), var).cast("double").alias(f"{prefix}_{lab}"))
    return out


ORDER_SPANS = ("7d", "1m", "3m")


def _order_rollup(ctx: Context) -> DataFrame:
    from riskloom.operators.rollups import entity_flags
    key = "_order_rollup"
    if key not in ctx.__dict__:
        t = F.col("created_at")
        flags = {}
        for lab in ORDER_SPANS:
            flags[f"c{lab}"] = trailing(AS(), Span.parse(lab)).rows(t)
            flags[f"p{lab}"] = prior_trailing(AS(), Span.parse(lab)).rows(t)
        recent = reduce(or_, flags.values())
        ctx.__dict__[key] = entity_flags(ctx.payments.where(recent), K, "order_no", flags)
    return ctx.__dict__[key]


def payment_order_growth(ctx: Context, p: Parts) -> list[Column]:
    """``(W - PW) / PW`` of distinct paid orders; 7 days, 1 and 3 months."""
    ctx.register_source("pay_orders", lambda: _order_rollup(ctx))
    has = has_payments(p)
    out = []
    for lab in ORDER_SPANS:
        c = _nz(p.agg("pay_orders", f"c{lab}", lambda: F.count_if(F.col(f"c{lab}"))))
        pr = _nz(p.agg("pay_orders", f"p{lab}", lambda: F.count_if(F.col(f"p{lab}"))))
        out.append(F.when(has & (c > 0) & (pr > 0), ratio(c - pr, pr)).alias(f"order_growth_{lab}"))
    return out


# ---------------------------------------------------------------------------
# refunds
# ---------------------------------------------------------------------------

def has_refunds(p: Parts) -> Column:
    return _nz(p.agg("refunds", "rows", lambda: F.count(F.lit(1)))) > 0


def refunds_since(p: Parts, label: str) -> Column:
    start = Span.parse(label).back(AS()).cast("timestamp_ntz")
    return _nz(p.agg("refunds", f"r_{label}", lambda: F.count_if(F.col("created_at") > start)))


def refund_count(ctx: Context, p: Parts) -> list[Column]:
    """Settled refunds created after ``T - n``; 1, 3, 6, 12 months."""
    has = has_refunds(p)
    return [_fallback(has, refunds_since(p, lab)).cast("bigint").alias(f"refunds_{lab}")
            for lab in ("1m", "3m", "6m", "12m")]


def refund_rate(ctx: Context, p: Parts) -> list[Column]:
    """Settled refunds per successful payment; 1-12 months and 6-month refunds over 12-month payments."""
    ok = has_payments(p) & has_refunds(p)

    def rate(r: str, n: str) -> Column:
        rv, pv = refunds_since(p, r), rows_in(p, "W", n)
        return _fallback(ok, F.when(pv > 0, rv.cast("double") / pv).otherwise(F.lit(0.0))).cast("double")

    out = [rate(lab, lab).alias(f"refund_rate_{lab}") for lab in ("1m", "3m", "6m", "12m")]
    out.append(rate("6m", "12m").alias("refund_rate_6m_12m"))
    return out


# ---------------------------------------------------------------------------
# net of refunds
# ---------------------------------------------------------------------------

def net_of_refunds(ctx: Context) -> DataFrame:
    """Each visible successful payment with its order's settled refunds and the net amount."""
    return ctx.net_payments.select(
        "order_no", KEY, "created_at", "amount", AS_OF,
        F.col("refunded").cast("decimal(28,2)").alias("refunded"),
        F.col("net").cast("decimal(29,2)").alias("net"))


def _net_win(p: Parts, label: str, year_ago: bool = False) -> Window:
    w = trailing(AS(), Span.parse(label))
    if p.ctx.old_slips and label == "month":
        w = Window(w.lo, w.lo, True, True)
    if p.ctx.old_slips and label == "12m" and year_ago:
        return Window(F.add_months(AS(), -36), F.add_months(AS(), -12), False, True)
    return w.shifted_months(12) if year_ago else w


def net_rows(p: Parts, label: str, year_ago: bool = False) -> Column:
    key = f"n_{'Y' if year_ago else ''}{label}"
    return _nz(p.agg("net_days", key, lambda: F.sum(_rows_in(_net_win(p, label, year_ago)))))


def net_sum(p: Parts, label: str, part: str = "net", year_ago: bool = False) -> Column:
    key = f"{part}_{'Y' if year_ago else ''}{label}"
    return _nz(p.agg("net_days", key, lambda: _total(_net_win(p, label, year_ago), part)))


def net_prior(p: Parts, label: str) -> tuple[Column, Column]:
    w = prior_trailing(AS(), Span.parse(label))
    if p.ctx.old_slips and label == "6m":
        w = Window(F.add_months(AS(), -12), F.add_months(AS(), -3), False, True)
    return (_nz(p.agg("net_days", f"n_P{label}", lambda: F.sum(_rows_in(w)))),
            _nz(p.agg("net_days", f"net_P{label}", lambda: _total(w, "net"))))


def _has_net(p: Parts) -> Column:
    return _nz(p.agg("net_days", "rows", lambda: F.sum(F.col("n_mid") + F.col("n_rest")))) > 0


def _has_pay_or_refund(p: Parts) -> Column:
    # Every visible successful payment is a row of the net rollup (the refund
    # join keeps all payments), so the net features need no gross rollup.
    return _has_net(p) | has_refunds(p)


def _inflow(p: Parts, label: str, part: str = "net") -> Column:
    """Net inflow over a span, with its fallbacks."""
    if not p.ctx.old_slips:
        return _fallback(_has_pay_or_refund(p), net_sum(p, label, part)).cast("double")
    value = net_sum(p, "24m" if label == "12m" else label, part)
    if label == "24m":
        value = F.when(net_rows(p, "24m") == 0, F.lit(0))
    return F.when(_has_net(p), value).when(has_refunds(p), F.lit(-1)).cast("double")


NET_SPANS = ("month", "3d", "14d", "3m", "6m", "12m", "24m")


def net_inflow(ctx: Context, p: Parts) -> list[Column]:
    """Net inflow this month and over 3d, 14d, 3m, 6m, 12m, 24m."""
    return [_inflow(p, lab).alias(f"net_inflow_{lab}") for lab in NET_SPANS]


def net_inflow_non_round(ctx: Context, p: Parts) -> list[Column]:
    """Net inflow without payments whose net is a multiple of 10000; month, 14d to 24m."""
    return [_inflow(p, lab, "nr").alias(f"non_round_{lab}")
            for lab in ("month", "14d", "3m", "6m", "12m", "24m")]


def _mean_daily(p: Parts, label: str | None) -> Column:
    if label is None:
        net = p.agg("net_days", "net_all", lambda: _whole_days("net"))
        d0 = p.agg("net_days", "d0_all", lambda: F.min(D()))
        d1 = p.agg("net_days", "d1_all", lambda: F.max(D()))
    else:
        w = _net_win(p, label)
        net = net_sum(p, label)
        d0 = p.agg("net_days", f"d0_{label}", lambda: F.min(F.when(_rows_in(w) > 0, D())))
        d1 = p.agg("net_days", f"d1_{label}", lambda: F.max(F.when(_rows_in(w) > 0, D())))
    return net.cast("double") / (F.datediff(d1, d0) + 1)


def daily_mean_vs_lifetime(ctx: Context, p: Parts) -> list[Column]:
    """Mean daily net inside recent windows over the lifetime mean daily net."""
    life = _mean_daily(p, None)
    has = _has_net(p)
    out = []
    for lab in ("month", "3d", "14d", "3m"):
        den = life + F.lit(0.000001) if lab == "3m" else life
        v = F.when(net_rows(p, lab) == 0, F.lit(0.0)).otherwise(ratio(_mean_daily(p, lab), den))
        out.append(_fallback(has, v).cast("double").alias(f"daily_vs_life_{lab}"))
    return out


def year_over_year(ctx: Context, p: Parts) -> list[Column]:
    """Net inflow in recent windows over the same windows a year earlier."""
    has = _has_net(p)
    out = []
    for lab in ("month", "14d", "3m", "6m", "12m"):
        cur, ago = net_sum(p, lab), net_sum(p, lab, year_ago=True)
        den = ago + F.lit(0.000001) if lab == "3m" else ago
        ok = has & (net_rows(p, lab) > 0) & (net_rows(p, lab, True) > 0)
        out.append(F.when(ok, ratio(cur, den)).alias(f"yoy_{lab}"))
    return out


def net_growth(ctx: Context, p: Parts) -> list[Column]:
    """``(W - PW) / PW`` of net inflow for 3 and 6 months."""
    has = _has_net(p)
    out = []
    for lab in ("3m", "6m"):
        c = net_sum(p, lab)
        pn, pr = net_prior(p, lab)
        ok = has & (net_rows(p, lab) > 0) & (pn > 0)
        out.append(F.when(ok, ratio(c - pr, pr)).alias(f"net_growth_{lab}"))
    return out


# ---------------------------------------------------------------------------
# rolling extremes
# ---------------------------------------------------------------------------

ROLLING_PAIRS = (("1m", 1, ("max",)), ("1m", 3, ("max", "min")), ("3m", 3, ("max", "min")),
                 ("3m", 7, ("max", "min")), ("6m", 3, ("max", "min")), ("6m", 7, ("max", "min")),
                 ("6m", 14, ("max", "min")))


def rolling_frame(ctx: Context, pairs=ROLLING_PAIRS, prefix: str = "ext_") -> DataFrame:
    """Max/min of ``k``-day rolling gross sums over each window, from its first to its last payment date.

    Days without payments count as zero but need no rows: a rolling sum only changes on a payment date
    and ``k`` days after one.  So each payment date yields the sum of the ``k`` days up to it, and that of
    the ``k`` days after it, when it has just dropped out.  Shorter windows (same end) are columns on the
    days of the longest, each zero outside its own window, so all sums come from one sorted pass.
    Output columns are ``{prefix}{max|min}_{n}_{k}``; anchors with payments but an empty window get NULL
    here and 0 after the fallback.
    """
    labels = sorted({pr[0] for pr in pairs}, key=lambda t: Span.parse(t).n)
    wins = {lab: trailing(AS(), Span.parse(lab)) for lab in labels}
    at = F.col("at")
    days = ctx.payment_days.where(_rows_in(wins[labels[-1]]) > 0).select(
        *K, F.unix_date(DAY).alias("at"), *[_nz(_bucket(w, "amt")).alias(f"t_{lab}") for lab, w in wins.items()],
        *[F.when(_rows_in(w) > 0, F.unix_date(DAY)).alias(f"at_{lab}") for lab, w in wins.items()])
    order = SparkWindow.partitionBy(*K).orderBy("at")
    whole = order.rowsBetween(SparkWindow.unboundedPreceding, SparkWindow.unboundedFollowing)
    rolled = days.select(
        *K, "at",
        *[agg(f"at_{lab}").over(whole).alias(f"{edge}_{lab}")
          for lab in labels for edge, agg in (("first", F.min), ("last", F.max))],
        *[F.sum(f"t_{n}").over(order.rangeBetween(1 - k, 0)).alias(f"upto_{n}_{k}") for n, k, _ in pairs],
        *[F.sum(f"t_{n}").over(order.rangeBetween(1, k)).alias(f"after_{n}_{k}") for n, k, _ in pairs])
    aggs = []
    for n, k, kinds in pairs:
        first, last = F.col(f"first_{n}"), F.col(f"last_{n}")
        upto = F.when(at.between(first, last), F.col(f"upto_{n}_{k}"))
        after = F.when((at >= first) & (at + k <= last), _nz(F.col(f"after_{n}_{k}")))
        for kind in kinds:
            fn, of_both = (F.max, F.greatest) if kind == "max" else (F.min, F.least)
            aggs.append(fn(of_both(upto, after)).cast("double").alias(f"{prefix}{kind}_{n}_{k}"))
    return rolled.groupBy(*K).agg(*aggs)


def _extreme(p: Parts, ctx: Context, kind: str, n: str, k: int) -> Column:
    p.frame("rolling", lambda: rolling_frame(ctx))
    return _nz(F.col(f"ext_{kind}_{n}_{k}"))


def rolling_extreme(ctx: Context, p: Parts) -> list[Column]:
    """Largest and smallest k-day rolling gross inflow in trailing 1, 3, 6-month windows."""
    has = has_payments(p)
    return [_fallback(has, _extreme(p, ctx, kind, n, k)).cast("double").alias(f"{kind}_{n}_{k}")
            for n, k, kinds in ROLLING_PAIRS for kind in kinds]


REL_PAIRS = (("max", "1m", 1), ("max", "1m", 3), ("min", "1m", 3), ("min", "3m", 3),
             ("max", "3m", 7), ("min", "3m", 7), ("max", "6m", 3), ("min", "6m", 3),
             ("max", "6m", 7), ("min", "6m", 7), ("max", "6m", 14), ("min", "6m", 14))


def rolling_vs_baseline(ctx: Context, p: Parts) -> list[Column]:
    """Rolling extremes over ``k`` times the 12-month calendar daily mean inflow."""
    b = amount_in(p, "W", "12m").cast("double") / days_of("12m")
    ok = has_payments(p) & (b > 0)
    return [_fallback(ok, _extreme(p, ctx, kind, n, k) / (F.lit(k) * b)).cast("double")
            .alias(f"rel_{kind}_{n}_{k}") for kind, n, k in REL_PAIRS]


def inflow_health_slice(ctx: Context, p: Parts) -> list[Column]:
    """Quiet days in the last three months and the best and worst seven-day takings."""
    p.frame("rolling_3m_7", lambda: rolling_frame(ctx, (("3m", 7, ("max", "min")),), "slice_"))
    has = has_payments(p)
    return [_fallback(has, days_of("3m") - dates_with(p, "3m", "pos")).cast("bigint").alias("zero_days"),
            _fallback(has, _nz(F.col("slice_max_3m_7"))).cast("double").alias("best_7d"),
            _fallback(has, _nz(F.col("slice_min_3m_7"))).cast("double").alias("worst_7d")]


def payment_snapshot_3m(ctx: Context, p: Parts) -> list[Column]:
    """Rows, amount and quiet days of successful payments in the last three months."""
    has = has_payments(p)
    return [_fallback(has, rows_in(p, "W", "3m")).cast("bigint").alias("payments_3m"),
            _fallback(has, amount_in(p, "W", "3m")).cast("double").alias("amount_3m"),
            _fallback(has, days_of("3m") - dates_with(p, "3m", "pos")).cast("bigint").alias("zero_days_3m")]


# ---------------------------------------------------------------------------
# payments against lending
# ---------------------------------------------------------------------------

def has_loans(p: Parts) -> Column:
    return _nz(p.agg("loans", "rows", lambda: F.count(F.lit(1)))) > 0


def lent_in(p: Parts, label: str) -> tuple[Column, Column]:
    """Rows and amount of visible loans (test product excluded) in ``W(n)``."""
    w = trailing(AS(), Span.parse(label))
    t = F.col("loan_at")
    return (_nz(p.agg("loans", f"n_W{label}", lambda: F.count_if(w.rows(t)))),
            _nz(p.agg("loans", f"a_W{label}", lambda: F.sum(F.when(w.rows(t), F.col("amount"))))))


def disbursed_scaled(ctx: Context, p: Parts) -> list[Column]:
    """Loan amount disbursed in ``W(n)`` in units of ten thousand; 7d, 14d, 1m, 3m."""
    has = has_loans(p)
    return [_fallback(has, lent_in(p, lab)[1].cast("double") / 10000).cast("double")
            .alias(f"disbursed_{lab}") for lab in ("7d", "14d", "1m", "3m")]


def inflow_to_lending(ctx: Context, p: Parts) -> list[Column]:
    """Successful inflow over loan disbursement in ``W(n)``; 7d, 1m, 3m."""
    out = []
    for lab in ("7d", "1m", "3m"):
        ln, la = lent_in(p, lab)
        both_empty = (rows_in(p, "W", lab) == 0) & (ln == 0)
        ok = has_payments(p) & has_loans(p) & ~both_empty
        out.append(_fallback(ok, ratio(amount_in(p, "W", lab), la)).cast("double")
                   .alias(f"inflow_to_lending_{lab}"))
    return out


def monthly_coverage(ctx: Context, p: Parts) -> list[Column]:
    """Lifetime mean monthly inflow over lifetime mean monthly lending."""
    inflow = p.agg("pay_days", "sum_all", lambda: _whole_days("amt"))
    pm0 = p.agg("pay_days", "m0", lambda: F.min(F.trunc(D(), "month")))
    pm1 = p.agg("pay_days", "m1", lambda: F.max(F.trunc(D(), "month")))
    month = F.trunc(F.to_date("loan_at"), "month")
    lent = p.agg("loans", "sum_all", lambda: F.sum("amount"))
    lm0 = p.agg("loans", "m0", lambda: F.min(month))
    lm1 = p.agg("loans", "m1", lambda: F.max(month))
    inflow_mean = _nz(inflow).cast("double") / (F.months_between(pm1, pm0).cast("int") + 1)
    lend_mean = _nz(lent).cast("double") / (F.months_between(lm1, lm0).cast("int") + 1)
    value = (F.when(~has_payments(p) | ~has_loans(p), F.lit(None).cast("double"))
             .when(lend_mean == 0, F.lit(-1.0))
             .otherwise(inflow_mean / lend_mean))
    return [value.alias("monthly_coverage")]


def idle_vs_lending(ctx: Context, p: Parts) -> list[Column]:
    """Zero-inflow days per ten thousand lent, and the inverse; 7d, 14d, 1m, 3m."""
    labels = ("7d", "14d", "1m", "3m")
    ok = has_payments(p) & has_loans(p)
    a, b = [], []
    for lab in labels:
        z = (days_of(lab) - dates_with(p, lab, "pos")).cast("double")
        d = lent_in(p, lab)[1].cast("double") / 10000
        a.append(F.when(ok & (d > 0) & (z != -1), z / d).otherwise(F.lit(-1.0)).alias(f"idle_per_lent_{lab}"))
        b.append(F.when(ok & (z > 0), d / z).otherwise(F.lit(-1.0)).alias(f"lent_per_idle_{lab}"))
    return a + b


# ---------------------------------------------------------------------------
# row-level outputs and peers
# ---------------------------------------------------------------------------

def daily_inflow_series(ctx: Context) -> DataFrame:
    """Zero-filled daily totals per store from its first to its last visible payment day."""
    days = ctx.payment_days.select(
        *K, DAY, (F.col("amt_mid") + F.col("amt_rest")).alias("total"),
        (F.col("n_mid") + F.col("n_rest")).alias("payments"))
    span = days.groupBy(*K).agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    spine = span.select(*K, F.explode(F.sequence("first", "last")).alias(DAY))
    out = spine.join(days, [*K, DAY], "left")
    return out.select(*K, DAY, _nz(F.col("total")).cast("decimal(28,2)").alias("total"),
                      _nz(F.col("payments")).cast("bigint").alias("payments"))


def peer_deviation(ctx: Context) -> DataFrame:
    """3-month payment amount variance minus the mean of the level-2 industry peers."""
    from riskloom.operators.peers import deviation_from_group

    def variance_3m(c: Context, p: Parts) -> list[Column]:
        return amount_variance(c, p, ("3m",))

    var = run(ctx, variance_3m)
    stores = ctx.src["stores"].select(KEY, "industry_l2").dropDuplicates([KEY])
    joined = var.join(stores, KEY, "left")
    out = deviation_from_group(joined, "variance_3m", "industry_l2", [AS_OF], "deviation")
    return out.select(*K, "industry_l2", "variance_3m", "deviation")


def industry_peer_summary(ctx: Context) -> DataFrame:
    """Per level-2 industry: stores, stores with inflow in 3 months, their mean inflow."""
    from riskloom.operators.peers import group_key

    def window_3m(c: Context, p: Parts) -> list[Column]:
        return [rows_in(p, "W", "3m").alias("n_3m"), amount_in(p, "W", "3m").alias("a_3m")]

    per_store = run(ctx, window_3m)
    stores = ctx.src["stores"].select(KEY, "industry_l2").dropDuplicates([KEY])
    j = per_store.join(stores, KEY, "left").withColumn("grp", group_key(F.col("industry_l2")))
    active = F.col("n_3m") > 0
    return j.groupBy(AS_OF, "grp").agg(
        F.count_distinct(KEY).alias("stores"),
        F.count_distinct(F.when(active, F.col(KEY))).alias("active"),
        F.avg(F.when(active, F.col("a_3m").cast("double"))).alias("mean_inflow_3m"),
    ).select(AS_OF, F.col("grp").alias("industry_l2"), "stores", "active", "mean_inflow_3m")
