"""Operational-event features: complaints, freezes, collections, investigations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.windows import Span, closed
from riskloom.operators.asof import AS_OF
from riskloom.operators.rollups import entity_flags
from riskloom.plans.context import KEY, K, Context
from riskloom.plans.loans import billed_in, has_loans, open_any
from riskloom.plans.parts import Parts

D5 = (7, 14, 30, 60, 90)
D7 = (7, 14, 30, 60, 90, 180, 360)


def _nz(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _contains_any(c: Column, words) -> Column:
    return F.coalesce(reduce(lambda a, w: a | c.contains(w), words, F.lit(False)), F.lit(False))


def _c(ctx: Context, n: int):
    return closed(ctx.T, Span(n, "d"))


def _entity_source(ctx: Context, name: str, rows_fn, entity: str, time_col: str, ns) -> None:
    """Register a per-entity rollup with one flag per window ``C(n)`` as source ``name``."""
    def build() -> DataFrame:
        key = f"_{name}"
        if key not in ctx.__dict__:
            t = F.col(time_col)
            rows = rows_fn()
            ctx.__dict__[key] = entity_flags(rows, K, entity, {f"w{n}": _c(ctx, n).rows(t) for n in ns})
        return ctx.__dict__[key]
    ctx.register_source(name, build)


def _rows_source(ctx: Context, name: str, rows_fn) -> None:
    def build() -> DataFrame:
        key = f"_{name}"
        if key not in ctx.__dict__:
            ctx.__dict__[key] = rows_fn()
        return ctx.__dict__[key]
    ctx.register_source(name, build)


# ---------------------------------------------------------------------------
# complaints
# ---------------------------------------------------------------------------

def counting_complaints(src, vocab) -> DataFrame:
    """Qualifying complaints with the store of their in-scope application."""
    c = src["complaints"]
    ok = (F.col("app_id") != vocab.junk_app_id) & _contains_any(F.col("type"), vocab.complaint_words)
    scoped = reduce(lambda a, p: a | F.col("product_type").startswith(p),
                    vocab.scoped_type_prefixes, F.lit(False))
    apps = (src["applications"].where(F.coalesce(scoped, F.lit(False)))
            .select("app_id", KEY).distinct())
    return c.where(ok).join(apps, "app_id", "inner").select("app_id", KEY, "created_at", "type")


def _complaints(ctx: Context, p: Parts) -> tuple[Column, list[Column]]:
    def rows() -> DataFrame:
        return ctx.cut(counting_complaints(ctx.src, ctx.v), "created_at")

    _rows_source(ctx, "complaint_rows", rows)
    _entity_source(ctx, "complaint_apps", rows, "app_id", "created_at", D5)
    has = _nz(p.agg("complaint_rows", "rows", lambda: F.count(F.lit(1)))) > 0
    counts = [_nz(p.agg("complaint_apps", f"w{n}", lambda: F.count_if(F.col(f"w{n}")))) for n in D5]
    return has, counts


def complaint_count(ctx: Context, p: Parts) -> list[Column]:
    """Distinct applications with a counting complaint created in ``C(n)``."""
    has, counts = _complaints(ctx, p)
    return [F.when(has, c).otherwise(F.lit(-1)).cast("bigint").alias(f"complaints_{n}d")
            for n, c in zip(D5, counts)]


def complaint_rate(ctx: Context, p: Parts) -> list[Column]:
    """Complained-about applications per open loan (any product type)."""
    _, counts = _complaints(ctx, p)
    o = open_any(ctx, p)
    return [F.when((c > 0) & (o > 0), c.cast("double") / o).otherwise(F.lit(-1.0))
            .alias(f"complaint_rate_{n}d") for n, c in zip(D5, counts)]


# ---------------------------------------------------------------------------
# freezes
# ---------------------------------------------------------------------------

def store_freeze_count(ctx: Context, p: Parts) -> list[Column]:
    """Store-scope freeze rows in ``C(n)``, n of 7 to 360 days."""
    _rows_source(ctx, "store_freezes", lambda: ctx.cut(
        ctx.src["freezes"].where(F.col("scope") == ctx.v.store_scope), "frozen_at"))
    has = _nz(p.agg("store_freezes", "rows", lambda: F.count(F.lit(1)))) > 0
    t = F.col("frozen_at")
    return [F.when(has, _nz(p.agg("store_freezes", f"f{n}", lambda: F.count_if(_c(ctx, n).rows(t)))))
            .otherwise(F.lit(-1)).cast("bigint").alias(f"store_freezes_{n}d") for n in D7]


def order_freeze_count(ctx: Context, p: Parts) -> list[Column]:
    """Distinct frozen applications in ``C(n)``, order scope, test product excluded."""
    def rows() -> DataFrame:
        return ctx.cut(ctx.src["freezes"].where(
            (F.col("scope") == ctx.v.order_scope) & ctx.not_test_product("product_group")), "frozen_at")

    _rows_source(ctx, "order_freezes", rows)
    _entity_source(ctx, "frozen_apps", rows, "app_id", "frozen_at", D7)
    has = _nz(p.agg("order_freezes", "rows", lambda: F.count(F.lit(1)))) > 0
    return [F.when(has, _nz(p.agg("frozen_apps", f"w{n}", lambda: F.count_if(F.col(f"w{n}")))))
            .otherwise(F.lit(-1)).cast("bigint").alias(f"order_freezes_{n}d") for n in D7]


# ---------------------------------------------------------------------------
# collections
# ---------------------------------------------------------------------------

def _lost(ctx: Context, p: Parts) -> tuple[Column, list[Column]]:
    v = ctx.v
    _rows_source(ctx, "collections", lambda: ctx.cut(ctx.src["collections"].where(
        ctx.not_test_product()
        & F.coalesce(F.col("cashout_flag").isin(*v.cashout_flags) | (F.col("lost_flag") == v.lost_flag),
                     F.lit(False))), "entered_at"))
    has = _nz(p.agg("collections", "rows", lambda: F.count(F.lit(1)))) > 0
    t = F.col("entered_at")
    sums = [_nz(p.agg("collections", f"lost{n}", lambda: F.sum(F.when(_c(ctx, n).rows(t), F.col("amount_due")))))
            for n in D5]
    return has, sums


def lost_contact_amount(ctx: Context, p: Parts) -> list[Column]:
    """Amount due of lost-contact or cash-out collection entries in ``C(n)``."""
    has, sums = _lost(ctx, p)
    return [F.when(has, s_.cast("double")).otherwise(F.lit(-1.0)).alias(f"lost_amount_{n}d")
            for n, s_ in zip(D5, sums)]


def lost_contact_rate(ctx: Context, p: Parts) -> list[Column]:
    """Lost-contact collection amount over principal billed in ``C(n)``."""
    has, sums = _lost(ctx, p)
    loans = has_loans(p)
    out = []
    for n, s_ in zip(D5, sums):
        a = F.when(has, s_.cast("double")).otherwise(F.lit(-1.0))
        b = F.when(loans, billed_in(ctx, p, n).cast("double")).otherwise(F.lit(-1.0))
        out.append(F.when((b > 0) & (a >= 0), a / b).otherwise(F.lit(-1.0)).alias(f"lost_rate_{n}d"))
    return out


# ---------------------------------------------------------------------------
# investigations
# ---------------------------------------------------------------------------

def fraud_case_count(ctx: Context, p: Parts) -> list[Column]:
    """Distinct applications of fraud or cash-out cases closed in ``C(n)``."""
    v = ctx.v
    def rows() -> DataFrame:
        return ctx.cut(ctx.src["investigations"].where(
            ctx.not_test_product("product_group") & _contains_any(F.col("finding"), v.fraud_findings)
            & F.col("closed_at").isNotNull()), "closed_at")

    _rows_source(ctx, "fraud_cases", rows)
    _entity_source(ctx, "fraud_apps", rows, "app_id", "closed_at", D7)
    has = _nz(p.agg("fraud_cases", "rows", lambda: F.count(F.lit(1)))) > 0
    return [F.when(has, _nz(p.agg("fraud_apps", f"w{n}", lambda: F.count_if(F.col(f"w{n}")))))
            .otherwise(F.lit(-1)).cast("bigint").alias(f"fraud_cases_{n}d") for n in D7]
