"""Credit-application features: applicant counts, mix, amounts, growth, scores.

Most features count distinct customers.  They share one rollup to
``(store, as_of, customer)`` with a boolean flag per window and condition
(``Context``-memoised), so the whole family costs one shuffle keyed by
customer plus a small store-level aggregation, and a store holding a large
share of all applications is spread over its customers.

"Source" below is a visible decided application without the test product;
without one a store gets the feature's no-source value (usually ``-1``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arith import floor_days
from riskloom.functions.geo import distance_m, valid_position
from riskloom.functions.windows import Span, closed, half_open, midnight, prior_closed
from riskloom.operators.asof import AS_OF
from riskloom.operators.rollups import packed_flags, unpacked_flags
from riskloom.plans.context import KEY, K, Context
from riskloom.plans.parts import Parts

D5 = (7, 14, 30, 60, 90)
D3 = (7, 14, 30)


def AS() -> Column:
    return F.col(AS_OF)


def _nz(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _any_prefix(c: Column, prefixes) -> Column:
    return F.coalesce(reduce(lambda a, p: a | c.startswith(p), prefixes, F.lit(False)), F.lit(False))


def _contains_any(c: Column, words) -> Column:
    return F.coalesce(reduce(lambda a, w: a | c.contains(w), words, F.lit(False)), F.lit(False))


def _c(ctx: Context, days: int) -> "closed":
    return closed(ctx.T, Span(days, "d"))


# ---------------------------------------------------------------------------
# shared rollups
# ---------------------------------------------------------------------------

def application_rows(ctx: Context) -> DataFrame:
    """Visible application rows with the common predicates as columns."""
    a = ctx.applications
    v = ctx.v
    stores = (ctx.src["stores"].select(KEY, F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
              .dropDuplicates([KEY]))
    amount = F.col("amount")
    far = (valid_position(F.col("lat"), F.col("lon")) & valid_position(F.col("s_lat"), F.col("s_lon"))
           & (distance_m(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")) > 3000))
    # Dealt out by customer after the join, so that a hot store's rows don't stay in one task.
    return a.join(stores, KEY, "left").repartition(KEY, "customer_id").select(
        KEY, AS_OF, "customer_id", "app_id", "applied_at", "status", "amount", "industry_l1",
        "industry_l2", "upload_status", "reject_type", "reject_reason",
        F.coalesce(ctx.not_test_product(), F.lit(False)).alias("pc_ok"),
        F.coalesce(ctx.decided(), F.lit(False)).alias("dec"),
        ctx.scoped().alias("scoped"),
        F.coalesce(F.col("industry_l1").isin(*v.age_mix_industries), F.lit(False)).alias("agemix"),
        F.coalesce(((F.col("gender") == 0) & (F.col("age") >= 40))
                   | ((F.col("gender") == 1) & (F.col("age") >= 35)), F.lit(False)).alias("older"),
        F.coalesce(F.col("age") <= 19, F.lit(False)).alias("younger"),
        F.coalesce(F.substring("home_code", 1, 4) != F.substring("store_city_code", 1, 4),
                   F.lit(False)).alias("away"),
        F.coalesce(F.col("industry_l2") == v.cosmetic_industry, F.lit(False)).alias("cosmetic"),
        F.coalesce(_any_prefix(F.col("item"), v.item_keywords) & (amount >= v.high_ticket_floor),
                   F.lit(False)).alias("keyword"),
        F.coalesce(far, F.lit(False)).alias("far"),
        F.coalesce(F.col("upload_status").isin(*v.failed_upload_states), F.lit(False)).alias("failed"),
        (F.pmod(amount, F.lit(5000)) == 0).alias("round5k"),
    )


def customer_rollup(ctx: Context) -> DataFrame:
    """One row per ``(store, as_of, customer)`` with a flag per feature condition and window."""
    key = "_customer_rollup"
    if key in ctx.__dict__:
        return ctx.__dict__[key]
    rows = application_rows(ctx)
    t = F.col("applied_at")
    base = F.col("dec") & F.col("pc_ok") & F.col("scoped")
    amount = F.col("amount")
    flags: dict[str, Column] = {}
    maxima: dict[str, Column] = {}
    for n in D5:
        c = _c(ctx, n).rows(t)
        p = prior_closed(ctx.T, Span(n, "d")).rows(t)
        b = base & c
        flags[f"b{n}"] = b
        flags[f"mb{n}"] = b & F.col("agemix")
        flags[f"old{n}"] = b & F.col("agemix") & F.col("older")
        flags[f"young{n}"] = b & F.col("agemix") & F.col("younger")
        flags[f"pb{n}"] = base & p
        flags[f"rb{n}"] = F.col("dec") & F.col("pc_ok") & c
        flags[f"rf{n}"] = F.col("dec") & F.col("pc_ok") & c & F.col("failed")
        maxima[f"amax{n}"] = F.when(b, amount)
        maxima[f"pmax{n}"] = F.when(base & p, amount)
    for n in D3:
        b = base & _c(ctx, n).rows(t)
        flags[f"away{n}"] = b & F.col("away")
        flags[f"cos{n}"] = b & F.col("cosmetic")
        flags[f"kw{n}"] = b & F.col("cosmetic") & F.col("keyword")
        flags[f"far{n}"] = b & F.col("far")
        keep = b & (amount.isNull() | ~F.col("round5k"))
        flags[f"mrem{n}"] = keep
        maxima[f"mmax{n}"] = F.when(keep, amount)
    scoped_any = F.col("pc_ok") & F.col("scoped")
    for ind in ctx.v.recent_industries:
        for n in (1, 3, 7):
            flags[f"ind_{ind}_{n}"] = scoped_any & (F.col("industry_l2") == ind) & _c(ctx, n).rows(t)
    packed = ctx.stage(ctx.gather(packed_flags(rows, K, "customer_id", flags, maxima), *K))
    out = unpacked_flags(packed, K, "customer_id", list(flags), list(maxima))
    ctx.__dict__[key] = out
    return out


def _store_position(ctx: Context) -> DataFrame:
    """Per anchor: whether the store has a usable position."""
    stores = ctx.src["stores"].select(KEY, "lat", "lon").dropDuplicates([KEY])
    return ctx.anchors.frame.join(stores, KEY, "left").select(
        *K, F.coalesce(valid_position(F.col("lat"), F.col("lon")), F.lit(False)).alias("store_pos"))


def _cust_source(ctx: Context) -> None:
    ctx.register_source("cust", lambda: customer_rollup(ctx))


def _decided_source(ctx: Context) -> Column:
    return F.coalesce(ctx.decided() & ctx.not_test_product(), F.lit(False))


def first_application(ctx: Context, p: Parts, name: str) -> Column:
    """A column of :attr:`Context.first_applications`."""
    p.frame("first_applications", lambda: ctx.first_applications)
    return F.col(name)


def src_ok(ctx: Context, p: Parts) -> Column:
    """A visible decided application without the test product."""
    return first_application(ctx, p, "first_decided_counted").isNotNull()


def cust(ctx: Context, p: Parts, flag: str) -> Column:
    """Number of customers with ``flag`` set."""
    _cust_source(ctx)
    return _nz(p.agg("cust", flag, lambda: F.count_if(F.col(flag))))


def _share(hit: Column, base: Column, min_base: int = 1) -> Column:
    return F.when(base >= min_base, hit.cast("double") / base).otherwise(F.lit(-1.0))


# ---------------------------------------------------------------------------
# customer-count features
# ---------------------------------------------------------------------------

def industry_applicants(ctx: Context, p: Parts) -> list[Column]:
    """Distinct applicants of dental, eye and hearing applications over 1, 3, 7 days."""
    any_app = first_application(ctx, p, "first_applied").isNotNull()
    return [F.when(any_app, cust(ctx, p, f"ind_{i}_{n}")).otherwise(F.lit(-1)).cast("bigint")
            .alias(f"{i}_{n}d") for i in ctx.v.recent_industries for n in (1, 3, 7)]


def applicant_count(ctx: Context, p: Parts) -> list[Column]:
    """Distinct decided in-scope applicants in ``C(n)``, n of 7 to 90 days."""
    ok = src_ok(ctx, p)
    return [F.when(ok, cust(ctx, p, f"b{n}")).otherwise(F.lit(-1)).cast("bigint")
            .alias(f"applicants_{n}d") for n in D5]


def older_share(ctx: Context, p: Parts) -> list[Column]:
    """Share of medical and beauty applicants who are older; base of at least 10."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _share(cust(ctx, p, f"old{n}"), cust(ctx, p, f"mb{n}"), 10)).otherwise(F.lit(-1.0))
            .alias(f"older_share_{n}d") for n in D5]


def younger_share(ctx: Context, p: Parts) -> list[Column]:
    """Share of medical and beauty applicants aged 19 or under; base of at least 10."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _share(cust(ctx, p, f"young{n}"), cust(ctx, p, f"mb{n}"), 10)).otherwise(F.lit(-1.0))
            .alias(f"younger_share_{n}d") for n in D5]


def _max_sum(ctx: Context, p: Parts, col: str) -> tuple[Column, Column]:
    _cust_source(ctx)
    return (_nz(p.agg("cust", f"sum_{col}", lambda: F.sum(col))), _nz(p.agg("cust", f"cnt_{col}", lambda: F.count(col))))


def applied_amount(ctx: Context, p: Parts) -> list[Column]:
    """Sum over customers of their largest request, and its mean per customer."""
    ok = src_ok(ctx, p)
    total, mean = [], []
    for n in D5:
        s_, c = _max_sum(ctx, p, f"amax{n}")
        total.append(F.when(ok, s_.cast("double")).otherwise(F.lit(-1.0)).alias(f"amount_{n}d"))
        mean.append(F.when(ok, F.when(c > 0, s_.cast("double") / c).otherwise(F.lit(0.0)))
                    .otherwise(F.lit(-1.0)).alias(f"mean_{n}d"))
    return total + mean


def _growth(cur: Column, prior: Column) -> Column:
    return F.when(prior > 0, cur.cast("double") / prior - 1).otherwise(F.lit(-99.0))


def applicant_growth(ctx: Context, p: Parts) -> list[Column]:
    """Distinct decided applicants in ``C(n)`` over the prior period, minus 1."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _growth(cust(ctx, p, f"b{n}"), cust(ctx, p, f"pb{n}"))).otherwise(F.lit(-99.0))
            .alias(f"growth_{n}d") for n in D5]


def applied_growth(ctx: Context, p: Parts) -> list[Column]:
    """Requested credit (per-customer maxima) in ``C(n)`` over the prior period, minus 1."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _growth(_max_sum(ctx, p, f"amax{n}")[0], _max_sum(ctx, p, f"pmax{n}")[0]))
            .otherwise(F.lit(-99.0)).alias(f"amount_growth_{n}d") for n in D5]


def days_since_first(ctx: Context, p: Parts) -> list[Column]:
    """Whole days from the first decided in-scope application to ``T``."""
    days = floor_days(first_application(ctx, p, "first_in_scope"), midnight(AS()))
    return [F.coalesce(days, F.lit(-1)).cast("bigint").alias("days_since_first")]


def _modal_frame(ctx: Context) -> DataFrame:
    cust_ = customer_rollup(ctx)
    stacked = cust_.select(*K, F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.col(f"mrem{n}").alias("rem"), F.col(f"mmax{n}").alias("mx"))
        for n in D3])).alias("s")).select(*K, "s.*").where(F.col("rem"))
    per_value = stacked.where(F.col("mx").isNotNull()).groupBy(*K, "n", "mx").agg(
        F.count(F.lit(1)).alias("c"))
    mode = per_value.groupBy(*K).pivot("n", list(D3)).agg(F.max("c"))
    return mode.select(*K, *[F.col(str(n)).alias(f"modal_mode{n}") for n in D3])


def modal_amount_share(ctx: Context, p: Parts) -> list[Column]:
    """Share of customers whose largest non-round request is the commonest value."""
    ok = src_ok(ctx, p)
    p.frame("modal", lambda: _modal_frame(ctx))
    out = []
    for n in D3:
        rem, m = cust(ctx, p, f"mrem{n}"), _nz(F.col(f"modal_mode{n}"))
        out.append(F.when(ok & (rem > 0), m.cast("double") / rem).otherwise(F.lit(-1.0))
                   .alias(f"modal_share_{n}d"))
    return out


def out_of_town(ctx: Context, p: Parts) -> list[Column]:
    """Share of customers whose home area differs from the store's city."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _share(cust(ctx, p, f"away{n}"), cust(ctx, p, f"b{n}"))).otherwise(F.lit(-1.0))
            .alias(f"out_of_town_{n}d") for n in D3]


def segment_share(ctx: Context, p: Parts) -> list[Column]:
    """Share of customers applying for cosmetic surgery; base of at least 10."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _share(cust(ctx, p, f"cos{n}"), cust(ctx, p, f"b{n}"), 10)).otherwise(F.lit(-1.0))
            .alias(f"cosmetic_share_{n}d") for n in D3]


def keyword_high_ticket_share(ctx: Context, p: Parts) -> list[Column]:
    """Among cosmetic-surgery customers, the share buying a keyword treatment for 15000 or more."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _share(cust(ctx, p, f"kw{n}"), cust(ctx, p, f"cos{n}"))).otherwise(F.lit(-1.0))
            .alias(f"keyword_share_{n}d") for n in D3]


def distant_share(ctx: Context, p: Parts) -> list[Column]:
    """Share of customers applying more than 3 km from the store; base of at least 10."""
    p.frame("store_pos", lambda: _store_position(ctx))
    pos = F.coalesce(F.col("store_pos"), F.lit(False))
    ok = src_ok(ctx, p) & pos
    return [F.when(ok, _share(cust(ctx, p, f"far{n}"), cust(ctx, p, f"b{n}"), 10)).otherwise(F.lit(-1.0))
            .alias(f"distant_share_{n}d") for n in D3]


def receipt_failure_share(ctx: Context, p: Parts) -> list[Column]:
    """Share of decided customers (any product type) whose receipt upload failed."""
    ok = src_ok(ctx, p)
    return [F.when(ok, _share(cust(ctx, p, f"rf{n}"), cust(ctx, p, f"rb{n}"), 10)).otherwise(F.lit(-1.0))
            .alias(f"receipt_fail_{n}d") for n in D5]


def approx_applicant_count(ctx: Context, p: Parts, rsd: float = 0.01) -> list[Column]:
    """HyperLogLog estimate of distinct decided in-scope applicants in ``C(30d)``."""
    dec = F.coalesce(ctx.decided(), F.lit(False))
    cond = dec & F.coalesce(ctx.not_test_product(), F.lit(False)) & ctx.scoped() \
        & _c(ctx, 30).rows(F.col("applied_at"))
    any_decided = first_application(ctx, p, "first_decided").isNotNull()
    est = _nz(p.agg("apps", "hll30", lambda: F.approx_count_distinct(F.when(cond, F.col("customer_id")), rsd)))
    return [F.when(any_decided, est).otherwise(F.lit(-1)).cast("bigint").alias("applicants_30d")]


# ---------------------------------------------------------------------------
# row-count features
# ---------------------------------------------------------------------------

def _decided_rows(ctx: Context, p: Parts) -> tuple[Column, Column]:
    return _decided_source(ctx), src_ok(ctx, p)


def approval_rate(ctx: Context, p: Parts) -> list[Column]:
    """Approved or disbursed rows over decided rows in ``C(n)``; 30, 90, 180 days."""
    src, ok = _decided_rows(ctx, p)
    approved = F.col("status").isin(*ctx.v.approved_statuses)
    t = F.col("applied_at")
    out = []
    for n in (30, 90, 180):
        w = _c(ctx, n).rows(t)
        r = _nz(p.agg("apps", f"dec_C{n}", lambda: F.count_if(src & w)))
        a = _nz(p.agg("apps", f"appr_C{n}", lambda: F.count_if(src & w & approved)))
        out.append(F.when(ok, F.when(r > 0, a.cast("double") / r).otherwise(F.lit(0.0)))
                   .otherwise(F.lit(-1.0)).alias(f"approval_{n}d"))
    return out


def rejection_mix(ctx: Context, p: Parts) -> list[Column]:
    """Policy rejections on a score basis and on a rule basis over decided rows in ``H(n)``."""
    v = ctx.v
    src, ok = _decided_rows(ctx, p)
    policy = F.coalesce((F.col("status") == v.rejected_status)
                        & (F.col("reject_type") == v.policy_reject_type), F.lit(False))
    reason = F.col("reject_reason")
    for decoy in v.score_reason_decoys:
        reason = F.replace(reason, F.lit(decoy), F.lit(""))
    by_score = policy & _contains_any(reason, v.score_reason_words) \
        & ~F.coalesce(reason.contains(v.score_reason_veto), F.lit(False))
    by_rule = policy & ~by_score
    t = F.col("applied_at")
    out = []
    for n in (30, 90, 180):
        h = half_open(ctx.T, Span(n, "d")).rows(t)
        r = _nz(p.agg("apps", f"dec_H{n}", lambda: F.count_if(src & h)))
        sc = _nz(p.agg("apps", f"score_H{n}", lambda: F.count_if(src & h & by_score)))
        ru = _nz(p.agg("apps", f"rule_H{n}", lambda: F.count_if(src & h & by_rule)))
        good = ok & (r > 0)
        out.append(F.when(good, sc.cast("double") / r).otherwise(F.lit(-1.0)).alias(f"by_score_{n}d"))
        out.append(F.when(good, ru.cast("double") / r).otherwise(F.lit(-1.0)).alias(f"by_rule_{n}d"))
    return out


# ---------------------------------------------------------------------------
# scores and receipts
# ---------------------------------------------------------------------------

SCORE_COLS = tuple(f"score_{i}" for i in range(1, 9))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Newest score row per application; ties go to the largest score_1, then score_2, ...

    ``max`` of a struct compares fields in order with NULL lowest, so this is
    one partially aggregated ``groupBy`` rather than a window over all scores.
    """
    best = F.max(F.struct("scored_at", *SCORE_COLS)).alias("best")
    return scores.groupBy("app_id").agg(best).select("app_id", "best.*")


def latest_score(src) -> DataFrame:
    """Latest score row per application present in both tables, with store and time."""
    # Rows sharing an app_id are copies, so a hash distinct keeps one row per
    # application without the sort that dropDuplicates' first() over strings needs.
    apps = src["applications"].select("app_id", KEY, "applied_at").distinct()
    return latest_scores(src["scores"]).join(apps, "app_id", "inner").select(
        "app_id", KEY, "applied_at", "scored_at", *SCORE_COLS)


def _scored_applications(ctx: Context) -> DataFrame:
    """Decided in-scope applications of scored industries with the store-chosen latest score ``s``."""
    key = "_scored_applications"
    if key in ctx.__dict__:
        return ctx.__dict__[key]
    v = ctx.v
    scored_industries = [i for i, _ in v.score_by_industry]
    a = ctx.applications.where(ctx.decided() & ctx.not_test_product() & ctx.scoped()
                               & F.col("industry_l2").isin(*scored_industries))
    apps = a.select(*K, "app_id", "applied_at").distinct()
    scored = apps.join(latest_scores(ctx.src["scores"]), "app_id", "inner")
    stores = ctx.src["stores"].select(KEY, F.col("industry_l2").alias("store_industry")).dropDuplicates([KEY])
    j = scored.join(stores, KEY, "left").repartition(KEY, "app_id")
    pick = None
    for industry, col in v.score_by_industry:
        cond = F.col("store_industry") == industry
        pick = F.when(cond, F.col(col)) if pick is None else pick.when(cond, F.col(col))
    out = j.withColumn("s", pick)
    ctx.__dict__[key] = out
    return out


def industry_score_mean(ctx: Context, p: Parts) -> list[Column]:
    """Mean latest score, model chosen by the store's industry, over decided in-scope applications."""
    ctx.register_source("scored", lambda: _scored_applications(ctx))
    t = F.col("applied_at")
    out = []
    for n in D5:
        m = p.agg("scored", f"m{n}", lambda: F.avg(F.when(_c(ctx, n).rows(t), F.col("s"))))
        out.append(F.when(m > 0, m).otherwise(F.lit(-1.0)).alias(f"score_mean_{n}d"))
    return out


def failed_receipts(src, vocab=None) -> DataFrame:
    """Decided applications (any product type) whose receipt upload failed."""
    from riskloom.sources.vocabulary import DEFAULT
    v = vocab or DEFAULT
    a = src["applications"]
    cond = (F.col("status").isin(*v.decided_statuses) & (F.col("product_code") != v.test_product_code)
            & F.col("upload_status").isin(*v.failed_upload_states))
    return a.where(cond).select("app_id", KEY, "customer_id", "applied_at").distinct()
