"""Declared schemas of the source tables and a lazy loader.

Money is DECIMAL(18,2) and event times are TIMESTAMP_NTZ (local wall-clock
time, no zone).  Reading with a declared schema means a drifting extract fails
loudly instead of silently changing types, and lets Parquet prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "stores": (
        "store_id string, name string, industry_l1 string, industry_l2 string, staff int, "
        "business_end timestamp_ntz, profit_grade string, delinquency_grade string, "
        "business_loan_flag int, lat double, lon double, city_code string"),
    "payments": (
        "order_no string, store_id string, created_at timestamp_ntz, amount decimal(18,2), "
        "status string"),
    "refunds": (
        "order_no string, store_id string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "amount decimal(18,2), status string"),
    "applications": (
        "app_id string, store_id string, customer_id string, applied_at timestamp_ntz, "
        "status int, product_code string, product_type string, industry_l1 string, "
        "industry_l2 string, amount decimal(18,2), gender int, age int, home_code string, "
        "store_city_code string, item string, lat double, lon double, reject_type string, "
        "reject_reason string, upload_status string"),
    "scores": (
        "app_id string, scored_at timestamp_ntz, score_1 double, score_2 double, "
        "score_3 double, score_4 double, score_5 double, score_6 double, score_7 double, "
        "score_8 double"),
    "loans": (
        "loan_id string, store_id string, app_id string, loan_at timestamp_ntz, "
        "amount decimal(18,2), settled_at timestamp_ntz, product_code string, "
        "product_type string"),
    "instalments": (
        "loan_id string, tenor int, loan_at timestamp_ntz, due_at timestamp_ntz, "
        "finished_at timestamp_ntz, principal decimal(18,2), overdue_days int, "
        "product_type string"),
    "freezes": (
        "store_id string, app_id string, scope string, frozen_at timestamp_ntz, "
        "product_group string"),
    "complaints": "app_id string, created_at timestamp_ntz, type string",
    "collections": (
        "app_id string, store_id string, entered_at timestamp_ntz, amount_due decimal(18,2), "
        "lost_flag int, cashout_flag int, product_code string"),
    "investigations": (
        "case_id bigint, store_id string, app_id string, closed_at timestamp_ntz, "
        "finding string, product_group string, concluded_at timestamp_ntz, verdict string"),
    "performance": "store_id string, month string, bad_rate double",
}

TABLE_NAMES = tuple(SCHEMAS)

# Columns each table promises to fill; rows breaking a promise are quarantined
# by the validation job.
REQUIRED: dict[str, tuple[str, ...]] = {
    "stores": ("store_id",),
    "payments": ("created_at", "order_no", "store_id"),
    "refunds": ("created_at", "order_no", "store_id"),
    "applications": ("app_id", "applied_at", "store_id"),
    "scores": ("app_id", "scored_at"),
    "loans": ("loan_at", "loan_id", "store_id"),
    "instalments": ("due_at", "loan_at", "loan_id", "tenor"),
    "freezes": ("frozen_at", "scope", "store_id"),
    "complaints": ("app_id", "created_at"),
    "collections": ("app_id", "entered_at", "store_id"),
    "investigations": ("case_id", "store_id"),
    "performance": ("month", "store_id"),
}

# The event-time column of each table that has one.
EVENT_TIME: dict[str, str] = {
    "payments": "created_at",
    "refunds": "created_at",
    "complaints": "created_at",
    "applications": "applied_at",
    "scores": "scored_at",
    "loans": "loan_at",
    "freezes": "frozen_at",
    "collections": "entered_at",
}


class Sources:
    """Named source DataFrames, loaded lazily from a folder of Parquet files.

    ``Sources(spark, path)`` reads ``{path}/{name}.parquet`` with the declared
    schema on first use.  Frames can also be supplied directly (for example a
    JDBC read or a test fixture) with :meth:`from_frames`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: dict[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"no frame bound for table {name!r}")
            self._frames[name] = (self.spark.read.format(self.fmt).schema(SCHEMAS[name])
                                  .load(f"{self.path}/{name}.{self.fmt}"))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def with_frame(self, name: str, df: DataFrame) -> "Sources":
        frames = dict(self._frames)
        frames[name] = df
        out = Sources(self.spark, self.path, frames, self.fmt)
        return out
