"""Hand-computed values at the window edges (observation date 2024-03-15)."""

import datetime as dt

import pytest

from riskloom.plans import loans, payments
from riskloom.plans.context import Context
from riskloom.plans.parts import run
from tests.fixtures import empty_sources, money, payment, refund, store, ts

T = dt.date(2024, 3, 15)


@pytest.fixture(scope="module")
def pay_ctx(spark):
    rows = [
        payment("o1", "s1", "2024-02-15 00:00:00", 500),     # outside W(1m), inside C(1m)
        payment("o2", "s1", "2024-03-01 00:00:00", 10000),   # round; first instant of the month
        payment("o3", "s1", "2024-03-10 09:00:00", 600),     # refunded twice
        payment("o4", "s1", "2024-03-10 18:00:00", 600),
        payment("o5", "s1", "2024-03-13 12:00:00", 300),
        payment("o6", "s1", "2024-03-15 00:00:00", 200),     # exactly T: visible
        payment("o7", "s1", "2024-03-15 08:00:00", 999),     # after T: invisible
        payment("o8", "s1", "2024-03-14 10:00:00", 70, "F"),  # failed: ignored
    ]
    refunds = [refund("o3", "s1", "2024-03-11 10:00:00", 100), refund("o3", "s1", "2024-03-12 10:00:00", 50)]
    src = empty_sources(spark, stores=[store("s1"), store("s2")], payments=rows, refunds=refunds)
    return Context.at(src, T)


def values(ctx, fn, store_id="s1"):
    return run(ctx, fn).where(f"store_id = '{store_id}'").first().asDict()


def test_quiet_days(pay_ctx):
    assert values(pay_ctx, payments.inactive_days)["inactive_days_1m"] == 25
    assert values(pay_ctx, payments.zero_inflow_days)["zero_inflow_days_7d"] == 4
    assert values(pay_ctx, payments.low_inflow_days)["low_inflow_days_1m"] == 27


def test_counts_and_refunds(pay_ctx):
    assert values(pay_ctx, payments.payment_count)["payments_1m"] == 5
    assert values(pay_ctx, payments.refund_count)["refunds_1m"] == 2
    assert values(pay_ctx, payments.refund_rate)["refund_rate_1m"] == pytest.approx(0.4)


def test_variance_and_rolling(pay_ctx):
    assert values(pay_ctx, payments.amount_variance)["variance_3d"] == pytest.approx(2500)
    r = values(pay_ctx, payments.rolling_extreme)
    assert r["max_1m_3"] == 10000 and r["min_1m_3"] == 0


def test_net_of_refunds_once_per_order(pay_ctx):
    net = values(pay_ctx, payments.net_inflow)
    assert net["net_inflow_month"] == pytest.approx(11550)
    assert net["net_inflow_14d"] == pytest.approx(1550)
    assert net["net_inflow_24m"] == pytest.approx(12050)
    assert values(pay_ctx, payments.net_inflow_non_round)["non_round_month"] == pytest.approx(1550)
    assert values(pay_ctx, payments.calendar_daily_mean)["daily_mean_1m"] == pytest.approx(11700 / 29)


def test_store_without_payments_gets_sentinels(pay_ctx):
    assert values(pay_ctx, payments.inactive_days, "s2")["inactive_days_1m"] == -1
    assert values(pay_ctx, payments.net_inflow, "s2")["net_inflow_3m"] == -1
    assert values(pay_ctx, payments.payment_amount_growth, "s2")["amount_growth_1m"] is None


@pytest.fixture(scope="module")
def inst_ctx(spark):
    loan = ("L1", "s1", "A1", ts("2024-01-01 00:00:00"), money(700), None, "P2", "cardless")
    finishes = ["2024-02-27 10:00:00", "2024-03-01 10:00:00", "2024-03-02 10:00:00", "2024-03-03 10:00:00",
                "2024-03-06 10:00:00", "2024-03-20 10:00:00", None]
    inst = [("L1", i + 1, ts("2024-01-01 00:00:00"), ts("2024-03-01 00:00:00"), ts(f) if f else None,
             money(100), 0, "cardless") for i, f in enumerate(finishes)]
    src = empty_sources(spark, stores=[store("s1")], loans=[loan], instalments=inst)
    return Context.at(src, T)


def test_due_set_drops_prepaid(inst_ctx):
    due = values(inst_ctx, loans.principal_due)
    assert due["due_14d"] == 600 and due["due_30d"] == 700


def test_delinquency_and_cure(inst_ctx):
    d = values(inst_ctx, loans.delinquency_rate)
    assert d["late1_30d"] == pytest.approx(5 / 7)
    assert d["late4_30d"] == pytest.approx(3 / 7)
    assert values(inst_ctx, loans.cure_rate)["cure4_30d"] == pytest.approx(0.4)
