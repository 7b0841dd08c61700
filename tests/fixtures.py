"""Small hand-built source tables for edge cases.

All stores, orders and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from riskloom.sources.tables import SCHEMAS, TABLE_NAMES, Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def empty_sources(spark: SparkSession, **tables) -> Sources:
    """Sources with the given tables as rows; every other table empty."""
    frames = {}
    for name in TABLE_NAMES:
        frames[name] = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
    return Sources.from_frames(spark, frames)


def store(store_id: str, industry_l2: str = "dental", lat=None, lon=None):
    return (store_id, f"store {store_id}", "medical", industry_l2, 10, ts("2027-01-01"), "A", "B", 0,
            lat, lon, "110100")


def payment(order_no, store_id, when, amount, status="S"):
    return (order_no, store_id, ts(when), money(amount), status)


def refund(order_no, store_id, created, amount, updated=None, status="S"):
    return (order_no, store_id, ts(created), ts(updated or created), money(amount), status)
