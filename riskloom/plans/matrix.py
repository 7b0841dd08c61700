"""The feature matrix: every feature group for every anchor in one wide row.

The catalogue lists feature groups by family.  Groups of one source share
that source's memoised rollups, so the matrix scans and shuffles each source
a few times, not once per feature.  Assembly order matters and is fixed here:

1. each group applies its own fallbacks (``-1``, ``0``, ``-99``, NULL);
2. families a store does not qualify for are set to NULL (the family gate);
3. selected features get a deviation from the mean of their level-2
   industry peers, computed over every anchor of the run;
4. any remaining infinity becomes +/-999999999 and NaN becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.arith import clamp
from riskloom.operators.asof import AS_OF
from riskloom.operators.peers import deviations_from_group
from riskloom.plans import applications as app
from riskloom.plans import events as ev
from riskloom.plans import loans as ln
from riskloom.plans import payments as pay
from riskloom.plans import profile as prof
from riskloom.plans.context import KEY, K, Context
from riskloom.plans.parts import Parts

PAYMENT, CREDIT = "payment", "credit"


@dataclass(frozen=True)
class Group:
    name: str
    family: str
    fn: Callable[[Context], DataFrame]
    ids: str  # the features' short ids in output order; st001-003 stands for three of them

    @property
    def feature_ids(self) -> list[str]:
        out = []
        for item in self.ids.split():
            first, _, last = item.partition("-")
            out += [f"{first[:2]}{n:03}" for n in range(int(first[2:]), int(last) + 1)] if last else [first]
        return out

    @property
    def description(self) -> str:
        return (self.fn.__doc__ or self.name).strip().splitlines()[0]


CATALOGUE: tuple[Group, ...] = (
    Group("inactive_days", PAYMENT, pay.inactive_days, "sh070 sh101"),
    Group("zero_inflow_days", PAYMENT, pay.zero_inflow_days, "sh061_1 sh025_1 sh029_1 sh043_1"),
    Group("low_inflow_days", PAYMENT, pay.low_inflow_days, "sh030 sh044 sh052 sh018"),
    Group("disbursed_scaled", PAYMENT, pay.disbursed_scaled, "sh061_2 sh025_2 sh029_2 sh043_2"),
    Group("monthly_coverage", PAYMENT, pay.monthly_coverage, "sh012"),
    Group("inflow_to_lending", PAYMENT, pay.inflow_to_lending, "sh059 sh026 sh033"),
    Group("net_inflow", PAYMENT, pay.net_inflow, "sh014 sh063 sh023 sh102 sh124 sh086 sh089"),
    Group("net_inflow_non_round", PAYMENT, pay.net_inflow_non_round, "sh015 sh023_1 sh103 sh125 sh087 sh090"),
    Group("daily_mean_vs_lifetime", PAYMENT, pay.daily_mean_vs_lifetime, "sh013 sh062 sh022 sh102_1"),
    Group("year_over_year", PAYMENT, pay.year_over_year, "sh016 sh021 sh104 sh126 sh088"),
    Group("net_growth", PAYMENT, pay.net_growth, "sh105 sh127"),
    Group("payment_count", PAYMENT, pay.payment_count, "sh032_1 sh046_1 sh055_1 sh020_1"),
    Group("refund_count", PAYMENT, pay.refund_count, "sh031 sh045 sh053 sh019"),
    Group("calendar_daily_mean", PAYMENT, pay.calendar_daily_mean, "sh006 sh003 sh004"),
    Group("monthly_mean_drift", PAYMENT, pay.monthly_mean_drift, "sh005"),
    Group("payment_amount_growth", PAYMENT, pay.payment_amount_growth, "sh072 sh066 sh036"),
    Group("payment_order_growth", PAYMENT, pay.payment_order_growth, "sh071 sh065 sh035"),
    Group("amount_variance", PAYMENT, pay.amount_variance, "sh048 sh060 sh027 sh038"),
    Group("rolling_extreme", PAYMENT, pay.rolling_extreme, "sh128 sh130 sh132 sh092 sh093 sh095 sh098 sh112 sh115 sh118 sh121 sh106 sh109"),
    Group("rolling_vs_baseline", PAYMENT, pay.rolling_vs_baseline, "sh129 sh131 sh133 sh094 sh096 sh099 sh113 sh116 sh119 sh122 sh107 sh110"),
    Group("refund_rate", PAYMENT, pay.refund_rate, "sh032 sh046 sh055 sh020 sh054_1"),
    Group("idle_vs_lending", PAYMENT, pay.idle_vs_lending, "sh061 sh025 sh029 sh043 sh058 sh024 sh064 sh034"),
    Group("active_period_means", PAYMENT, pay.active_period_means, "sh076 sh077 sh081 sh082"),
    Group("industry_applicants", CREDIT, app.industry_applicants, "st036-044"),
    Group("applicant_count", CREDIT, app.applicant_count, "st011-015"),
    Group("older_share", CREDIT, app.older_share, "st001-005"),
    Group("younger_share", CREDIT, app.younger_share, "st006-010"),
    Group("applied_amount", CREDIT, app.applied_amount, "st016-025"),
    Group("applicant_growth", CREDIT, app.applicant_growth, "st026 st027 st028 st028_1 st029"),
    Group("applied_growth", CREDIT, app.applied_growth, "st030-034"),
    Group("days_since_first", CREDIT, app.days_since_first, "st035"),
    Group("modal_amount_share", CREDIT, app.modal_amount_share, "st048-050"),
    Group("out_of_town", CREDIT, app.out_of_town, "st051-053"),
    Group("segment_share", CREDIT, app.segment_share, "st054-056"),
    Group("keyword_high_ticket_share", CREDIT, app.keyword_high_ticket_share, "st045-047"),
    Group("distant_share", CREDIT, app.distant_share, "st057-059"),
    Group("industry_score_mean", CREDIT, app.industry_score_mean, "st065-069"),
    Group("receipt_failure_share", CREDIT, app.receipt_failure_share, "st060-064"),
    Group("approval_rate", CREDIT, app.approval_rate, "st181 st175 st178"),
    Group("rejection_mix", CREDIT, app.rejection_mix, "st179 st180 st173 st174 st176 st177"),
    Group("loan_count", CREDIT, ln.loan_count, "st070-074"),
    Group("loan_amount", CREDIT, ln.loan_amount, "st075-079"),
    Group("loan_growth", CREDIT, ln.loan_growth, "st080-089"),
    Group("open_loans", CREDIT, ln.open_loans, "st105"),
    Group("principal_due", CREDIT, ln.principal_due, "st116-120"),
    Group("delinquency_rate", CREDIT, ln.delinquency_rate, "st121-130"),
    Group("cure_rate", CREDIT, ln.cure_rate, "st131-138"),
    Group("billed_principal", CREDIT, ln.billed_principal, "st144_1 st145_1 st146_1 st147_1 st148_1"),
    Group("vintage_bad_rate", CREDIT, ln.vintage_bad_rate, "st170 st182 st183 st171 st172"),
    Group("complaint_count", CREDIT, ev.complaint_count, "st106-110"),
    Group("complaint_rate", CREDIT, ev.complaint_rate, "st111-115"),
    Group("store_freeze_count", CREDIT, ev.store_freeze_count, "st156-162"),
    Group("order_freeze_count", CREDIT, ev.order_freeze_count, "st163-169"),
    Group("lost_contact_amount", CREDIT, ev.lost_contact_amount, "st139-143"),
    Group("lost_contact_rate", CREDIT, ev.lost_contact_rate, "st144-148"),
    Group("fraud_case_count", CREDIT, ev.fraud_case_count, "st149-155"),
)

# Features compared with their level-2 industry peers (matrix column names).
PEER_FEATURES = ("refund_rate_6m_12m", "variance_1m", "variance_3m", "variance_3d",
                 "amount_growth_3m", "refund_rate_6m", "variance_7d",
                 "rel_max_3m_7", "rel_min_3m_7", "rel_max_6m_14", "rel_min_6m_14", "rel_max_6m_3",
                 "rel_min_6m_3", "rel_max_6m_7", "rel_min_6m_7")
# Short ids of their deviations, in the same order, and of the profile columns.
PEER_IDS = dict(zip(PEER_FEATURES, (
    "sh054 sh028 sh039 sh047 sh037 sh056 sh057 sh097 sh100 sh108 sh111 sh114 sh117 sh120 sh123").split()))
PROFILE_IDS = {"staff": "sh009", "profit_grade": "sh010", "delinquency_grade": "sh011", "years_to_end": "sh073"}
FEATURE_ID = "feature_id"  # key of the short id in a column's metadata

# Labels of the identity, gate and profile columns of the matrix.
PROFILE_LABELS = (
    ("store_id", "store id"), ("name", "store name"), ("industry_l1", "industry, level 1"),
    ("industry_l2", "industry, level 2"), ("business_loan_flag", "store takes business loans"),
    ("payment_family", "payment features computed (1) or not (0)"),
    ("credit_family", "credit features computed (1) or not (0)"),
    ("field_count", "number of feature fields the store gets"), ("as_of", "observation date"),
    ("staff", "staff count"), ("profit_grade", "profit grade"), ("delinquency_grade", "delinquency grade"),
    ("years_to_end", "signed whole years from the observation date to the licence end"),
)

IDENTITY = ("name", "industry_l1", "industry_l2", "business_loan_flag")
PROFILE = ("staff", "profit_grade", "delinquency_grade", "years_to_end")


def selected(families=(PAYMENT, CREDIT)) -> tuple[Group, ...]:
    return tuple(g for g in CATALOGUE if g.family in families)


def ungated(ctx: Context, groups=CATALOGUE) -> DataFrame:
    """All groups over one set of shared aggregates, before the family gate: one struct column per group."""
    parts = Parts(ctx)
    flags = prof.family_flags(ctx, parts)
    structs = [F.struct(*g.fn(ctx, parts)).alias(g.name) for g in groups]
    parts.frame("profile", lambda: prof.store_profile(ctx))
    return parts.build().select(*K, *[F.col(c) for c in IDENTITY + PROFILE], *flags, *structs)


def column_names(wide: DataFrame, groups) -> dict[str, dict[str, str]]:
    """Matrix name per group field: the field name, prefixed by the group when it collides."""
    fields = {g.name: [f.name for f in wide.schema[g.name].dataType.fields] for g in groups}
    seen: dict[str, int] = {}
    for names in fields.values():
        for n in names:
            seen[n] = seen.get(n, 0) + 1
    return {g: {n: (f"{g}_{n}" if seen[n] > 1 else n) for n in names} for g, names in fields.items()}


def base_matrix(ctx: Context, families=(PAYMENT, CREDIT), wide: DataFrame | None = None) -> DataFrame:
    """Identity, family flags, profile and gated feature columns per anchor (no peers).

    ``wide`` is the result of :func:`ungated` for these families, if it is at hand.
    """
    groups = selected(families)
    wide = ungated(ctx, groups) if wide is None else wide
    # Only the names of the whole catalogue are needed, so nothing is materialised for them.
    whole = wide if len(groups) == len(CATALOGUE) else ungated(Context(ctx.src, ctx.anchors, ctx.v), CATALOGUE)
    names = column_names(whole, CATALOGUE)
    cols = [F.col(KEY), *[F.col(c) for c in IDENTITY],
            F.col("payment_family"), F.col("credit_family"), F.col("field_count"), F.col(AS_OF),
            *[F.col(c).alias(c, metadata={FEATURE_ID: PROFILE_IDS[c]}) for c in PROFILE]]
    for g in groups:
        flag = F.col("payment_family" if g.family == PAYMENT else "credit_family")
        cols += [F.when(flag == 1, F.col(f"{g.name}.{field}")).alias(out, metadata={FEATURE_ID: short})
                 for (field, out), short in zip(names[g.name].items(), g.feature_ids, strict=True)]
    return wide.select(*cols)


def with_peers(matrix: DataFrame, peer_keys=(AS_OF,), features=PEER_FEATURES) -> DataFrame:
    """Add ``peer_{feature}``: value minus its level-2 industry mean (sentinels and NULL skipped).

    Features of a family left out of the matrix are skipped.
    """
    present = [f for f in features if f in matrix.columns]
    found = deviations_from_group(matrix, present, "industry_l2", list(peer_keys), [f"peer_{f}" for f in present])
    return found.select(*matrix.columns, *[
        F.col(f"peer_{f}").alias(f"peer_{f}", metadata={FEATURE_ID: PEER_IDS[f]}) for f in present])


def clamp_all(matrix: DataFrame) -> DataFrame:
    """Clamp every floating feature column."""
    return matrix.select(*[
        clamp(F.col(f.name)).alias(f.name, metadata=f.metadata) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name) for f in matrix.schema.fields])


def feature_matrix(ctx: Context, families=(PAYMENT, CREDIT), peer_keys=(AS_OF,),
                   wide: DataFrame | None = None) -> DataFrame:
    """The full matrix: base features, peer deviations, clamping.

    The peer means and the rows they are subtracted from both read the base
    matrix; a materialising context checkpoints it first, so it is computed
    once and the peer step restarts from the saved rows after a failure.
    """
    return clamp_all(with_peers(ctx.stage(base_matrix(ctx, families, wide)), peer_keys))


def feature_ids(matrix: DataFrame) -> dict[str, str]:
    """Short id of each feature column of a matrix, new or saved; a feature without one goes by its name."""
    other = {KEY, AS_OF, "snapshot_date", "payment_family", "credit_family", "field_count", *IDENTITY}
    return {f.name: f.metadata.get(FEATURE_ID, f.name) for f in matrix.schema if f.name not in other}


def numeric_features(matrix: DataFrame) -> list[str]:
    return [c for c in feature_ids(matrix) if isinstance(matrix.schema[c].dataType, T.NumericType)]


def dictionary_rows(ctx: Context) -> list[tuple]:
    """The catalogue as dictionary entries ``(feature_id, family, group, label, data_type, definition, position)``."""
    wide = ungated(ctx, CATALOGUE)
    names = column_names(wide, CATALOGUE)
    rows = []
    pos = 0
    for col, label in PROFILE_LABELS:
        pos += 1
        rows.append((col, "profile", "store_profile", label, wide.schema[col].dataType.simpleString(),
                     "Store attribute or run bookkeeping column", pos))
    for g in CATALOGUE:
        types = {f.name: f.dataType.simpleString() for f in wide.schema[g.name].dataType.fields}
        for c, out in names[g.name].items():
            pos += 1
            rows.append((out, g.family, g.name, f"{g.name}: {c}", types[c], g.description, pos))
    for f in PEER_FEATURES:
        pos += 1
        rows.append((f"peer_{f}", "peer", "peer_deviation", f"{f} minus the level-2 industry mean",
                     "double", "Value minus the mean of the store's level-2 industry peers", pos))
    return rows
