"""Runnable jobs: one function per query, each taking ``(spark, path)``.

``path`` is a folder holding the source tables as ``{name}.parquet``.  Store
features are computed for every distinct store of ``stores`` at ``as_of``
(default :data:`~riskloom.plans.context.DEFAULT_AS_OF`) and returned as a
DataFrame keyed by ``store_id``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.asof import AS_OF
from riskloom.plans import applications as app
from riskloom.plans import events as ev
from riskloom.plans import loans as ln
from riskloom.plans import patterns
from riskloom.plans import payments as pay
from riskloom.plans import profile as prof
from riskloom.plans.context import DEFAULT_AS_OF, Context, has_checkpoint_dir
from riskloom.plans.parts import run
from riskloom.sources.tables import Sources


def store_features(spark: SparkSession, path: str, fn, as_of=DEFAULT_AS_OF, shared: bool = False) -> DataFrame:
    """Evaluate one feature function for all stores at one date; ``as_of`` is dropped.

    With ``shared`` the rollups are materialised, for features that read one several times.
    """
    ctx = Context.at(Sources(spark, path), as_of, materialize=shared and has_checkpoint_dir(spark))
    return run(ctx, fn).drop(AS_OF)


def store_frame(spark: SparkSession, path: str, fn: Callable[[Context], DataFrame],
                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run a frame-producing function at one date; ``as_of`` is dropped."""
    ctx = Context.at(Sources(spark, path), as_of)
    return fn(ctx).drop(AS_OF)


# -- payment flow -----------------------------------------------------------

def daily_inflow_series(spark, path, as_of=DEFAULT_AS_OF):
    """Gap-filled daily successful payment totals per store."""
    return store_frame(spark, path, pay.daily_inflow_series, as_of)


def inactive_days(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.inactive_days, as_of)


def zero_inflow_days(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.zero_inflow_days, as_of)


def low_inflow_days(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.low_inflow_days, as_of)


def disbursed_scaled(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.disbursed_scaled, as_of)


def inflow_to_lending(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.inflow_to_lending, as_of)


def monthly_coverage(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.monthly_coverage, as_of)


def net_of_refunds(spark, path, as_of=DEFAULT_AS_OF):
    return store_frame(spark, path, pay.net_of_refunds, as_of)


def net_inflow(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.net_inflow, as_of)


def net_inflow_non_round(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.net_inflow_non_round, as_of)


def daily_mean_vs_lifetime(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.daily_mean_vs_lifetime, as_of)


def year_over_year(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.year_over_year, as_of)


def net_growth(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.net_growth, as_of)


def payment_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.payment_count, as_of)


def refund_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.refund_count, as_of)


def calendar_daily_mean(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.calendar_daily_mean, as_of)


def monthly_mean_drift(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.monthly_mean_drift, as_of)


def payment_amount_growth(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.payment_amount_growth, as_of)


def payment_order_growth(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.payment_order_growth, as_of)


def amount_variance(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.amount_variance, as_of)


def rolling_extreme(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.rolling_extreme, as_of, shared=True)


def rolling_vs_baseline(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.rolling_vs_baseline, as_of, shared=True)


def refund_rate(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.refund_rate, as_of)


def idle_vs_lending(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.idle_vs_lending, as_of)


def active_period_means(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, pay.active_period_means, as_of)


def peer_deviation(spark, path, as_of=DEFAULT_AS_OF):
    return store_frame(spark, path, pay.peer_deviation, as_of)


def industry_peer_summary(spark, path, as_of=DEFAULT_AS_OF):
    return store_frame(spark, path, pay.industry_peer_summary, as_of)


def inflow_health_slice(spark, path, as_of=DEFAULT_AS_OF):
    """Days without inflow in three months and the best and worst seven-day takings."""
    return store_features(spark, path, pay.inflow_health_slice, as_of, shared=True)


def month_end_history(spark, path, year: int = 2024):
    """The inflow health slice at every month end of ``year``, for every store."""
    import calendar
    import datetime as dt
    dates = [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]
    ctx = Context.at_dates(Sources(spark, path), dates, materialize=has_checkpoint_dir(spark))
    return run(ctx, pay.inflow_health_slice)


# -- applications -------------------------------------------------------------

def industry_applicants(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.industry_applicants, as_of)


def applicant_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.applicant_count, as_of)


def older_share(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.older_share, as_of)


def younger_share(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.younger_share, as_of)


def applied_amount(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.applied_amount, as_of)


def applicant_growth(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.applicant_growth, as_of)


def applied_growth(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.applied_growth, as_of)


def days_since_first(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.days_since_first, as_of)


def modal_amount_share(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.modal_amount_share, as_of)


def out_of_town(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.out_of_town, as_of)


def segment_share(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.segment_share, as_of)


def keyword_high_ticket_share(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.keyword_high_ticket_share, as_of)


def distant_share(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.distant_share, as_of)


def receipt_failure_share(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.receipt_failure_share, as_of)


def approx_applicant_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.approx_applicant_count, as_of)


def approval_rate(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.approval_rate, as_of)


def rejection_mix(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.rejection_mix, as_of)


def industry_score_mean(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, app.industry_score_mean, as_of)


def latest_score(spark, path):
    """Newest score row per application, with the application's store and time."""
    return app.latest_score(Sources(spark, path))


def failed_receipts(spark, path):
    """Decided applications whose receipt upload failed."""
    return app.failed_receipts(Sources(spark, path))


# -- loans and repayment ------------------------------------------------------

def loan_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.loan_count, as_of)


def loan_amount(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.loan_amount, as_of)


def loan_growth(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.loan_growth, as_of)


def open_loans(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.open_loans, as_of)


def visible_instalments(spark, path, as_of=DEFAULT_AS_OF):
    return store_frame(spark, path, ln.visible_instalments, as_of)


def principal_due(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.principal_due, as_of)


def delinquency_rate(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.delinquency_rate, as_of)


def cure_rate(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.cure_rate, as_of)


def billed_principal(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.billed_principal, as_of)


def vintage_bad_rate(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ln.vintage_bad_rate, as_of)


# -- operational events -------------------------------------------------------

def attribute_complaints(spark, path):
    """Qualifying complaints with the store of their application."""
    src = Sources(spark, path)
    from riskloom.sources.vocabulary import DEFAULT
    return ev.counting_complaints(src, DEFAULT)


def complaint_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ev.complaint_count, as_of)


def complaint_rate(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ev.complaint_rate, as_of)


def store_freeze_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ev.store_freeze_count, as_of)


def order_freeze_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ev.order_freeze_count, as_of)


def lost_contact_amount(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ev.lost_contact_amount, as_of)


def lost_contact_rate(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ev.lost_contact_rate, as_of)


def fraud_case_count(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, ev.fraud_case_count, as_of)


# -- profile, gates and anchors ---------------------------------------------

def store_profile(spark, path, as_of=DEFAULT_AS_OF):
    return store_frame(spark, path, prof.store_profile, as_of)


def family_flags(spark, path, as_of=DEFAULT_AS_OF):
    return store_features(spark, path, prof.family_flags, as_of)


def point_in_time_counts(spark, path, as_of=DEFAULT_AS_OF):
    return store_frame(spark, path, prof.point_in_time_counts, as_of)


def first_bad_month(spark, path, threshold: float = 0.2):
    """Backtest anchors: each store's first bad month end."""
    return prof.first_bad_month(Sources(spark, path)["performance"], threshold)


def first_fraud_verdict(spark, path):
    """Backtest anchors: each store's earliest concluded fraud verdict date."""
    from riskloom.sources.vocabulary import DEFAULT
    return prof.first_fraud_verdict(Sources(spark, path)["investigations"], DEFAULT)


def backtest_payment_snapshot(spark, path, threshold: float = 0.2):
    """Three-month payment features of each store at its own first bad month end."""
    src = Sources(spark, path)
    anchors = prof.first_bad_month(src["performance"], threshold)
    ctx = Context.at_anchors(src, anchors)
    return run(ctx, pay.payment_snapshot_3m)


# -- profiling and cleaning ---------------------------------------------------

def missing_profile(spark, path):
    """Missing-value profile of the applications table, most missing first."""
    from riskloom.plans import quality
    return quality.missing_profile(Sources(spark, path)["applications"])


def cardinality_profile(spark, path, ratio: float = 0.05):
    """Text columns of applications with few distinct values, as categorical candidates."""
    from riskloom.plans import quality
    return quality.cardinality_profile(Sources(spark, path)["applications"], ratio)


def narrow_types(spark, path):
    """Smallest numeric type per numeric column of instalments."""
    from riskloom.plans import quality
    return quality.narrow_types(Sources(spark, path)["instalments"])


def normalize_dates(spark, path):
    """Period texts of performance parsed into timestamps, with a reject flag."""
    from riskloom.plans import quality
    return quality.normalize_dates(Sources(spark, path)["performance"], "month")


def date_gaps(spark, path):
    """Gaps between due and finish times of every instalment row."""
    from riskloom.plans import quality
    return quality.date_gaps(Sources(spark, path)["instalments"], "due_at", "finished_at",
                             keep=("loan_id", "tenor"))


def shift_periods(spark, path):
    """Monthly period keys of performance shifted and snapped to month and quarter ends."""
    from riskloom.plans import quality
    return quality.shift_periods(Sources(spark, path)["performance"], "month")


def keep_script(spark, path):
    """Store names reduced to their common CJK ideographs."""
    from riskloom.plans import quality
    return quality.keep_script(Sources(spark, path)["stores"], "store_id", "name")


# -- feature matrix, snapshots and exports --------------------------------------

def _target(spark, target: str | None, name: str) -> str:
    from riskloom.session import work_dir
    return target or work_dir(spark, name)


def daily_feature_snapshot(spark, path, as_of=DEFAULT_AS_OF, target: str | None = None, run_date=None,
                           old_slips: bool = False):
    """Nightly job: the full feature matrix at ``as_of`` written as the run date's snapshot partition."""
    from riskloom.plans import pipeline
    return pipeline.daily_snapshot(Sources(spark, path), _target(spark, target, "feature_snapshot"),
                                   as_of, run_date, old_slips)


def literal_quirk_mode(spark, path, as_of=DEFAULT_AS_OF):
    """Net inflow with the slips of early snapshots, to reproduce those."""
    ctx = Context.at(Sources(spark, path), as_of, old_slips=True)
    found = run(ctx, pay.net_inflow, pay.net_inflow_non_round, pay.year_over_year, pay.net_growth)
    return found.selectExpr(
        "store_id", "net_inflow_month inflow_month", "non_round_month", "net_inflow_12m inflow_12m", "non_round_12m",
        "net_inflow_24m inflow_24m", "non_round_24m", "yoy_12m", "net_growth_6m growth_6m")


def backtest_feature_matrix(spark, path, target: str | None = None, run_date=DEFAULT_AS_OF):
    """The feature matrix at each store's first bad month end, written to its own table."""
    from riskloom.plans import pipeline
    return pipeline.backtest(Sources(spark, path), _target(spark, target, "feature_backtest"),
                             run_date=run_date)


def fraud_verdict_backtest(spark, path, target: str | None = None, run_date=DEFAULT_AS_OF):
    """The feature matrix at each store's first concluded fraud verdict, written to its own table.

    Returns the features that most often move before a fraud case.
    """
    from riskloom.plans import pipeline, profile
    from riskloom.sources.vocabulary import DEFAULT
    sources = Sources(spark, path)
    anchors = profile.first_fraud_verdict(sources["investigations"], DEFAULT)
    table = pipeline.backtest(sources, _target(spark, target, "feature_fraud_backtest"), anchors, run_date)
    return table.select("store_id", "as_of", "net_inflow_3m", "refund_rate_3m", "applicants_90d", "late1_90d",
                        "complaints_90d")


def incremental_refresh(spark, path, as_of=DEFAULT_AS_OF, target: str | None = None, run_date=None):
    """Restartable nightly run: only stores missing from the day's partition are computed."""
    from riskloom.plans import pipeline
    return pipeline.incremental_refresh(Sources(spark, path), _target(spark, target, "feature_snapshot"),
                                        as_of, run_date)


def pending_stores(spark, path, target: str | None = None, run_date=DEFAULT_AS_OF):
    """Stores not yet present in the run date's saved snapshot partition or partial results."""
    from riskloom.plans import pipeline
    from riskloom.sinks.snapshots import read_partition
    saved = [read_partition(spark, t, run_date) for t in (target, pipeline.partial_path(target))] if target else []
    return pipeline.pending_stores(Sources(spark, path)["stores"], *saved)


def feature_dictionary(spark, path, as_of=DEFAULT_AS_OF):
    """Label and definition of every column of the day's snapshot, by its last entry in the feature catalogue."""
    from riskloom.plans import matrix
    from riskloom.sinks.dictionary import DICTIONARY_SCHEMA, attach, with_catalogue
    ctx = Context.at(Sources(spark, path), as_of)
    snapshot = matrix.feature_matrix(ctx)
    own = spark.createDataFrame(matrix.dictionary_rows(ctx), DICTIONARY_SCHEMA)
    catalogue = spark.read.parquet(f"{path.rstrip('/')}/catalogue.parquet")
    return attach(snapshot, with_catalogue(own, matrix.feature_ids(snapshot), catalogue))[1]


def feature_json_export(spark, path, as_of=DEFAULT_AS_OF, target: str | None = None):
    """The day's feature records as JSON lines, numerics as doubles; returns the written lines."""
    from riskloom.plans import matrix
    from riskloom.sinks.exports import export_json
    out = _target(spark, target, "feature_json")
    ctx = Context.at(Sources(spark, path), as_of, materialize=True)
    export_json(matrix.feature_matrix(ctx), out)
    return spark.read.text(out)


def database_write(spark, path, as_of=DEFAULT_AS_OF, url: str | None = None, table: str = "store_features",
                   properties: dict | None = None, batch_size: int = 256):
    """Insert the day's feature records into a relational table in batches, NaN as NULL.

    Without ``url`` nothing is written and the prepared rows are returned.
    """
    from riskloom.plans import matrix
    from riskloom.sinks.exports import jdbc_write, nan_to_null
    from riskloom.sinks.snapshots import stamp
    ctx = Context.at(Sources(spark, path), as_of, materialize=True)
    rows = nan_to_null(stamp(matrix.feature_matrix(ctx), as_of))
    if url:
        jdbc_write(rows, url, table, properties, batch_size)
    return rows


def snapshot_write(spark, path, as_of=DEFAULT_AS_OF, run_date=None, target: str | None = None):
    """Write the store profile as the run date's partition; return that partition."""
    from riskloom.sinks.snapshots import read_partition, write_snapshot
    run_date = run_date or as_of
    out = _target(spark, target, "store_profile_snapshot")
    write_snapshot(store_profile(spark, path, as_of), out, run_date)
    return read_partition(spark, out, run_date)


def latest_snapshot_report(spark, path, dates=("2024-06-30", "2024-09-30"), target: str | None = None,
                           report: str | None = None):
    """Snapshot the store profile at each date, then export the newest partition as CSV."""
    from riskloom.sinks.exports import export_report
    from riskloom.sinks.snapshots import latest_snapshot, read_snapshots, write_snapshot
    out = _target(spark, target, "store_profile_snapshot")
    for d in dates:
        write_snapshot(store_profile(spark, path, d), out, d)
    latest = latest_snapshot(read_snapshots(spark, out), order_by="store_id")
    return export_report(latest, _target(spark, report, "store_profile_report"))


def latest_feature_report(spark, path, dates=("2024-06-30", "2024-09-30"), target: str | None = None,
                          report: str | None = None):
    """Daily report for risk staff: the newest feature matrix as CSV, with the feature dictionary beside it.

    ``dates`` are computed first; the report holds the newest date of the snapshot table.
    """
    from riskloom.plans import pipeline
    from riskloom.sinks.dictionary import last_entries
    from riskloom.sinks.exports import export_report
    from riskloom.sinks.snapshots import latest_snapshot, read_snapshots
    out, report = _target(spark, target, "feature_snapshot"), _target(spark, report, "feature_report")
    for d in dates:
        pipeline.daily_snapshot(Sources(spark, path), out, d)
    latest = latest_snapshot(read_snapshots(spark, out), order_by="applicants_90d")
    rows = export_report(latest, f"{report}/features")
    catalogue = spark.read.parquet(f"{path.rstrip('/')}/catalogue.parquet")
    last_entries(catalogue).write.mode("overwrite").option("header", True).csv(f"{report}/dictionary")
    return rows.select("store_id", "name", "snapshot_date", "applicants_90d", "late1_90d", "net_inflow_3m")


def feature_catalogue_check(spark, path, as_of=DEFAULT_AS_OF):
    """Feature ids that only the catalogue or only the nightly matrix has, and those that both have."""
    from riskloom.plans import matrix
    from riskloom.sinks.dictionary import compare_ids
    ids = matrix.feature_ids(matrix.feature_matrix(Context.at(Sources(spark, path), as_of)))
    return compare_ids(ids.values(), spark.read.parquet(f"{path.rstrip('/')}/catalogue.parquet"))


def loan_activity_means(spark, path, as_of=DEFAULT_AS_OF):
    return store_frame(spark, path, ln.activity_means, as_of)


# -- patterns over the whole history ------------------------------------------------

def score_before_application(spark, path):
    return patterns.score_before_application(Sources(spark, path))


def peak_open_exposure(spark, path):
    return patterns.peak_open_exposure(Sources(spark, path))


def peak_refunds_24h(spark, path):
    return patterns.peak_refunds(Sources(spark, path))


def application_bursts(spark, path):
    return patterns.application_bursts(Sources(spark, path))


def trouble_sequences(spark, path):
    return patterns.trouble_sequences(Sources(spark, path))


def rejection_cube(spark, path):
    return patterns.rejection_cube(Sources(spark, path))


def payment_size_quantiles(spark, path, as_of=DEFAULT_AS_OF, target: str | None = None):
    """Payment sizes per industry and window, from summaries in ``target`` that are built a year at a time."""
    sources, target = Sources(spark, path), _target(spark, target, "payment_sizes")
    for year, rows in _by_year(sources["payments"], "created_at"):
        patterns.add_payment_sizes(rows, sources["stores"], target, year)
    return patterns.payment_sizes(spark.read.parquet(target), as_of)


def returning_applicants(spark, path, target: str | None = None):
    """Applicants each store shares between spring and summer of 2024, from monthly summaries in ``target``."""
    sources, target = Sources(spark, path), _target(spark, target, "monthly_applicants")
    for year, rows in _by_year(sources["applications"], "applied_at"):
        patterns.add_applicants(rows, target, year)
    return patterns.returning_applicants(spark.read.parquet(target), sources["stores"])


def _by_year(rows, time_col: str):
    """The rows up to 2023, and those of 2024 and later, as loads that arrive one after the other."""
    recent = F.col(time_col) >= F.lit("2024-01-01").cast("timestamp_ntz")
    return ("until-2023", rows.where(~recent)), ("since-2024", rows.where(recent))


# -- early warning ----------------------------------------------------------------

def labelled_store_months(spark, path, target: str | None = None):
    """Training set of risk models: the feature matrix of each store-month before trouble, with its outcome."""
    from riskloom.plans import screening
    table = screening.training_matrix(Sources(spark, path), _target(spark, target, "labelled_store_months"))
    return table.select("store_id", AS_OF, "label", "bad_rate", *screening.INDICATORS)


def feature_screening(spark, path, target: str | None = None, report: str | None = None):
    """How well each feature alone separates stores about to turn bad from the others.

    Figures of every numeric feature go to ``report``; those of the leading indicators are returned.
    """
    from riskloom.plans import matrix, screening
    table = screening.training_matrix(Sources(spark, path), _target(spark, target, "labelled_store_months"))
    report = _target(spark, report, "feature_screening")
    features = ["bad_rate", *[c for c in matrix.numeric_features(table) if c not in ("label", "bad_rate")]]
    screening.screen(table, features).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report).where(F.col("feature").isin("bad_rate", *screening.INDICATORS))


def feature_drift(spark, path, dates=("2024-06-30", "2024-09-30"), report: str | None = None):
    """Which features moved between two nightly snapshots.

    Figures of every numeric feature go to ``report``; those of the leading indicators are returned.
    Both snapshots come from one pass over the tables.
    """
    from riskloom.plans import matrix, screening
    ctx = Context.at_dates(Sources(spark, path), dates, materialize=True)
    features = matrix.ungated(ctx)
    leading = ctx.stage(screening.indicators(ctx, gated=False, wide=features))
    whole = ctx.stage(matrix.feature_matrix(ctx, wide=features))

    def snapshots(df):
        return [df.where(F.col(AS_OF) == F.lit(d).cast("date")) for d in dates]

    screening.drift(*snapshots(whole), matrix.numeric_features(whole)).write.mode("overwrite").parquet(
        _target(spark, report, "feature_drift"))
    return screening.drift(*snapshots(leading), list(screening.INDICATORS))


def bad_month_forecast(spark, path, model: str | None = None, train_until="2023-12-31", score_from="2024-03-31"):
    """Early-warning list: the probability that a store turns bad within three months.

    The model is saved to ``model`` for later scoring.
    """
    import datetime as dt

    from riskloom.plans import screening
    sources = Sources(spark, path)
    labels = screening.saved(screening.labelled_months(sources["performance"]), "labelled-months")
    found = screening.indicators(Context.at_anchors(sources, labels))
    rows = screening.saved(labels.join(found, ["store_id", AS_OF], "left"), "forecast-rows")
    return screening.forecast(rows, _target(spark, model, "bad_month_model"),
                              dt.date.fromisoformat(train_until), dt.date.fromisoformat(score_from))


def hll_applicant_sketches(spark, path, as_of=DEFAULT_AS_OF, target: str | None = None):
    """Applicants per store over 7 to 360 days, estimated from a table of daily sketches.

    The table ``target`` first takes the applications up to a month before ``as_of``, then the later ones.
    """
    from riskloom.operators.sketches import add_load, distinct_in_windows
    sources, target = Sources(spark, path), _target(spark, target, "applicant_sketches")
    ctx = Context.at(sources, as_of)
    rows = sources["applications"].where(ctx.decided() & ctx.not_test_product() & ctx.scoped())
    recent = F.col("applied_at") >= F.date_sub(F.lit(as_of).cast("date"), 30)
    for load in (rows.where(~recent), rows.where(recent)):
        add_load(load, "store_id", "customer_id", "applied_at", target)
    return distinct_in_windows(spark.read.parquet(target), sources["stores"], "store_id", as_of,
                               (7, 14, 30, 60, 90, 180, 360), "applicants")


def validated_sources(spark, path, target: str | None = None):
    """Row counts read, kept and quarantined per source table; rows written by outcome."""
    from riskloom.sources.validation import validate
    return validate(Sources(spark, path), _target(spark, target, "validated_sources"))


def streaming_daily_inflow(spark, path, output: str | None = None, checkpoint: str | None = None):
    """Per-store daily successful totals kept up to date from the payments read as a stream."""
    from riskloom.streaming import daily_inflow
    output = _target(spark, output, "stream_daily_inflow")
    checkpoint = _target(spark, checkpoint, "stream_daily_inflow_checkpoint")
    query = daily_inflow.start(spark, f"{path.rstrip('/')}/payments.parquet", output, checkpoint)
    query.awaitTermination()
    return daily_inflow.current(spark, output)

