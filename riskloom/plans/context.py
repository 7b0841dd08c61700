"""The feature context: sources, anchors, vocabulary and shared rollups.

A context is created for one set of anchors.  Intermediate DataFrames such as
the visible successful payments or their daily rollup are built once and
memoised; when several features use the same memoised DataFrame inside one
plan, Spark reuses the exchange instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arith import split_amount
from riskloom.functions.windows import midnight
from riskloom.operators.asof import AS_OF, Anchors
from riskloom.operators.rollups import day_buckets, split_buckets
from riskloom.sources.tables import Sources
from riskloom.sources.vocabulary import DEFAULT, Vocabulary

KEY = "store_id"
K = [KEY, AS_OF]

# The observation date used when a job is given none: the last quarter end
# before the extract was taken (2025-01-01).
DEFAULT_AS_OF = dt.date(2024, 9, 30)


def has_checkpoint_dir(spark) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def ensure_checkpoint_dir(spark) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``), applied to the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Longest window over due dates: the cure rate looks back 180 days.
DUE_DAYS = 180
# Longest window over applications: approval and rejection rates look back 180 days.
APPLICATION_DAYS = 180


class Context:
    """Sources, anchors and vocabulary, with memoised shared rollups.

    With ``materialize=True`` the shared rollups (daily payment buckets,
    customer flags, loan and instalment aggregates) are written once with a
    reliable ``checkpoint()`` to the session's checkpoint folder.  Wide jobs
    such as the feature matrix then read them instead of recomputing them,
    their plans stay small, and a lost executor never forces a rerun from
    the raw sources.

    ``old_slips=True`` repeats known slips of early snapshots in net inflow, so
    that those can be reproduced: a payment counts once per refund of its order,
    the current month holds only payments timed at its first instant, 24-month
    sums stand in the 12-month columns, and two comparison periods overlap.
    """

    def __init__(self, sources: Sources, anchors: Anchors, vocab: Vocabulary = DEFAULT,
                 materialize: bool = False, old_slips: bool = False):
        self.old_slips = old_slips
        self.src = sources
        self.anchors = anchors
        self.v = vocab
        self.materialize = materialize
        self.extra_sources: dict = {}
        if materialize:
            ensure_checkpoint_dir(sources.spark)

    def stage(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` when materialising, else return it unchanged."""
        return df.checkpoint(eager=True) if self.materialize else df

    def gather(self, df: DataFrame, *keys: str) -> DataFrame:
        """``df`` with rows of equal ``keys`` side by side when materialising, else unchanged.

        Dozens of aggregates are taken per anchor over narrow rows.  A task then sends one wide row of partial
        results per anchor; with an anchor's rows spread over all tasks, each of those would send one.  Adaptive
        execution splits what is too large for a task, so a hot store's rows are still dealt out.
        """
        return df.hint("rebalance", *keys) if self.materialize else df

    @classmethod
    def at(cls, sources: Sources, as_of=DEFAULT_AS_OF, vocab: Vocabulary = DEFAULT,
           materialize: bool = False, old_slips: bool = False) -> "Context":
        """All distinct stores of ``stores`` at one observation date."""
        return cls(sources, Anchors.single(sources["stores"], as_of), vocab, materialize, old_slips)

    @classmethod
    def at_dates(cls, sources: Sources, dates, vocab: Vocabulary = DEFAULT,
                 materialize: bool = False) -> "Context":
        return cls(sources, Anchors.dates_for_all(sources["stores"], dates), vocab, materialize)

    @classmethod
    def at_anchors(cls, sources: Sources, frame: DataFrame, vocab: Vocabulary = DEFAULT,
                   materialize: bool = False) -> "Context":
        return cls(sources, Anchors.per_entity(frame), vocab, materialize)

    # -- helpers -------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        """A shared source frame by name, for :class:`~riskloom.plans.parts.Parts`."""
        builders = {
            "pay_days": lambda: self.payment_days,
            "net_days": lambda: self.net_days,
            "pay_rows": lambda: self.payments,
            "refunds": lambda: self.settled_refunds,
            "loans": lambda: self.loans,
            "dloans": lambda: self.distinct_loans,
            "inst": lambda: self.recent_instalments,
            "apps": lambda: self.applications,
        }
        if name in builders:
            return builders[name]()
        if name in self.extra_sources:
            return self.extra_sources[name]()
        raise KeyError(f"unknown source {name!r}")

    def register_source(self, name: str, builder) -> None:
        """Add a named source (memoised by the caller) for feature modules."""
        self.extra_sources.setdefault(name, builder)

    @property
    def T(self) -> Column:
        """Observation date of a cut row: a literal for one date, else the column."""
        return self.anchors.as_of_col()

    def finish(self, *aggs: DataFrame) -> DataFrame:
        """One row per anchor with its aggregates.

        When materialising, the rows are dealt out over a fixed number of tasks.  They are few and small but
        take long to evaluate, so partitions merged by size would leave most cores idle.  Anchors with dates
        of their own are dealt out before the joins, which keep them so.  A fixed date is no join key, and
        the joins would deal those anchors anew, so their joined rows are dealt out instead.
        """
        if not self.materialize:
            return self.anchors.finish(*aggs)
        tasks = int(self.src.spark.conf.get("spark.sql.shuffle.partitions"))
        if self.anchors.is_single:
            return self.anchors.finish(*aggs).repartition(tasks)
        return Anchors(self.anchors.frame.repartition(tasks, *K), KEY, self.anchors.dates).finish(*aggs)

    def cut(self, df: DataFrame, time_col: str | None) -> DataFrame:
        return self.anchors.cut(df, time_col)

    def not_test_product(self, col: str = "product_code") -> Column:
        # As in SQL, != drops NULL codes too.
        return F.col(col) != F.lit(self.v.test_product_code)

    def scoped(self, col: str = "product_type") -> Column:
        c = F.col(col)
        cond = F.lit(False)
        for prefix in self.v.scoped_type_prefixes:
            cond = cond | c.startswith(prefix)
        return F.coalesce(cond, F.lit(False))

    def decided(self, col: str = "status") -> Column:
        return F.col(col).isin(*self.v.decided_statuses)

    def success(self, col: str = "status") -> Column:
        return F.col(col) == F.lit(self.v.success_status)

    # -- payments ------------------------------------------------------------
    @cached_property
    def payments(self) -> DataFrame:
        """Visible successful payments, one row per payment row, with ``as_of``."""
        p = self.src["payments"].where(self.success())
        return self.cut(p, "created_at")

    @cached_property
    def settled_refunds(self) -> DataFrame:
        """Visible settled refunds (status success, settled at or before ``T``)."""
        r = self.src["refunds"].where(self.success() & F.col("updated_at").isNotNull())
        return self.cut(r, "updated_at")

    @cached_property
    def refund_per_order(self) -> DataFrame:
        """Settled refund total per store, order and anchor."""
        return (self.settled_refunds.groupBy(KEY, "order_no", AS_OF)
                .agg(F.sum("amount").alias("refunded")))

    @cached_property
    def net_payments(self) -> DataFrame:
        """Payments with ``refunded`` (0 without refunds) and ``net = amount - refunded``.

        Refunds are summed per order before the join, so an order refunded
        several times is still one payment row.
        """
        return self.net_of(self.payments)

    def net_of(self, payments: DataFrame) -> DataFrame:
        """Visible ``payments`` less their refunds; see :attr:`net_payments`."""
        refunds = self.refund_per_order
        if self.old_slips:
            refunds = self.settled_refunds.select(KEY, "order_no", AS_OF, F.col("amount").alias("refunded"))
        j = payments.join(refunds, [KEY, "order_no", AS_OF], "left")
        refunded = F.coalesce(F.col("refunded"), F.lit(0).cast("decimal(28,2)"))
        return j.select("order_no", KEY, "created_at", "amount", AS_OF,
                        refunded.alias("refunded"), (F.col("amount") - refunded).alias("net"))

    @cached_property
    def payment_days(self) -> DataFrame:
        """Daily rollup of gross successful payments (see ``day_buckets``).

        For one date the cut is a filter pushed to the scan.  For several
        dates or per-store dates the payments are rolled up to store and day
        once, and the anchors are attached to the daily rows, because gross
        daily totals do not depend on the observation date.
        """
        amount = F.col("amount")
        sums = {
            "amt": amount,
            "cnt": F.when(amount.isNotNull(), F.lit(1)).otherwise(F.lit(0)),
            "sq": amount * amount,
        }
        if self.anchors.is_single:
            return self.stage(self.gather(split_buckets(day_buckets(self.payments, K, "created_at", sums), "amt"), *K))
        paid = self.src["payments"].where(self.success())
        days = self.gather(split_buckets(day_buckets(paid, [KEY], "created_at", sums), "amt"), KEY)
        return self.stage(self.anchors.cut_buckets(days).select(*K, *days.columns[1:]))

    @cached_property
    def net_days(self) -> DataFrame:
        """Daily rollup of net payments, with the non-round part apart.

        With several anchors per store, only payments of orders that were ever
        refunded depend on the observation date.  The others are rolled up to
        store and day once, so a day can have two rows.
        """
        def days(rows: DataFrame, keys: list[str], net: str) -> DataFrame:
            non_round = F.when(F.pmod(F.col(net), F.lit(10000)) != 0, F.col(net))
            return split_buckets(day_buckets(rows, keys, "created_at", {"net": F.col(net), "nr": non_round}), "net", "nr")

        if self.anchors.is_single:
            return self.stage(self.gather(days(self.net_payments, K, "net"), *K))
        order = [KEY, "order_no"]
        paid = self.src["payments"].where(self.success())
        refunded = self.src["refunds"].where(self.success() & F.col("updated_at").isNotNull()).select(order).distinct()
        kept = self.anchors.cut_buckets(
            self.gather(days(paid.join(refunded, order, "left_anti"), [KEY], "amount"), KEY))
        changing = days(self.net_of(self.cut(paid.join(refunded, order, "left_semi"), "created_at")), K, "net")
        return self.stage(self.gather(changing, *K).unionByName(kept))

    # -- loans -----------------------------------------------------------------
    @cached_property
    def loans(self) -> DataFrame:
        """Visible loan rows (repeats kept) without the test product."""
        return self.cut(self.src["loans"].where(self.not_test_product()), "loan_at")

    @cached_property
    def distinct_loans(self) -> DataFrame:
        """Visible loans, one row per loan id (repeated rows are exact copies)."""
        return self.stage(self.gather(self.loans.dropDuplicates([KEY, AS_OF, "loan_id"]), *K))

    def open_at(self, settled: Column) -> Column:
        """A loan is open at ``T`` while unsettled or settled on a later date."""
        return settled.isNull() | (F.to_date(settled) > self.T)

    @cached_property
    def instalments(self) -> DataFrame:
        """Instalment rows of visible loans, with the loan's store and product type.

        ``finished_at`` is NULL when dated after ``T``; ``f`` is the effective
        finish (``T`` when unpaid) and ``delay`` the floored days from due to
        ``f``.
        """
        return self.instalments_of(self.distinct_loans, self.src["instalments"])

    @cached_property
    def recent_instalments(self) -> DataFrame:
        """Instalments due from ``DUE_DAYS`` before ``T`` on, the longest window over due dates.

        With fixed dates the bound is a literal that reaches the scan.
        """
        inst, due = self.src["instalments"], F.col("due_at")
        if self.anchors.dates is not None:
            inst = inst.where(due >= F.lit(dt.datetime.combine(min(self.anchors.dates), dt.time())
                                           - dt.timedelta(DUE_DAYS)))
        recent = self.instalments_of(self.distinct_loans, inst).where(due >= midnight(F.date_sub(self.T, DUE_DAYS)))
        high, low = split_amount(F.col("principal"))
        return self.stage(self.gather(recent.withColumns({"principal_high": high, "principal_low": low}), *K))

    def instalments_of(self, loans: DataFrame, inst: DataFrame) -> DataFrame:
        """``inst`` joined to ``loans``; see :attr:`instalments`."""
        from riskloom.functions.arith import floor_days

        loans = loans.select(KEY, AS_OF, "loan_id",
                                           F.col("product_type").alias("loan_type"),
                                           F.col("settled_at").alias("loan_settled_at"))
        inst = inst.select("loan_id", "tenor", "due_at", "finished_at",
                                              "principal", "overdue_days")
        j = inst.join(loans, "loan_id", "inner")
        fin = F.when(F.to_date("finished_at") <= self.T, F.col("finished_at"))
        j = j.withColumn("finished_at", fin)
        f = F.coalesce(F.col("finished_at"), midnight(self.T))
        return (j.withColumn("f", f)
                .withColumn("delay", floor_days(F.col("due_at"), F.col("f")))
                .withColumn("age_f", floor_days(F.col("f"), midnight(self.T))))

    # -- applications ----------------------------------------------------------
    @cached_property
    def applications(self) -> DataFrame:
        """Visible application rows of the last ``APPLICATION_DAYS`` (repeats kept)."""
        since = midnight(F.date_sub(self.T, APPLICATION_DAYS))
        return self.cut(self.src["applications"], "applied_at").where(F.col("applied_at") >= since)

    @cached_property
    def first_applications(self) -> DataFrame:
        """When a store's first application of each kind came in; NULL while none is visible.

        One row per store tells for every anchor whether there was any so far.
        """
        decided, counted = self.decided(), self.not_test_product()
        kinds = {"first_applied": F.lit(True), "first_counted": counted, "first_decided": decided,
                 "first_decided_counted": decided & counted, "first_in_scope": decided & counted & self.scoped()}
        firsts = self.src["applications"].groupBy(KEY).agg(
            *[F.min(F.when(kind, F.col("applied_at"))).alias(name) for name, kind in kinds.items()])
        return self.cut(firsts, None).select(
            *K, *[F.when(F.col(name) <= midnight(self.T), F.col(name)).alias(name) for name in kinds])
