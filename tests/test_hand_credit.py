"""Hand-computed values of application and event features (observation date 2024-03-15).

All customers, cases and amounts are made up for the tests.
"""

import datetime as dt
import re

import pytest

from riskloom.operators.asof import AS_OF
from riskloom.plans import applications, events, payments, profile
from riskloom.plans.context import Context
from riskloom.plans.parts import run
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.vocabulary import CHINESE
from tests.fixtures import empty_sources, money, payment, store, ts

T = dt.date(2024, 3, 15)


def row(table, **values):
    return tuple(values.get(c.split()[0]) for c in re.split(r",\s*(?![^(]*\))", SCHEMAS[table].strip()))


def application(app_id, customer, when, status=130, **more):
    fields = {"store_id": "s1", "product_code": "2", "product_type": "cardless", "industry_l1": "medical",
              "industry_l2": "dental", "amount": money(1000), "gender": 0, "age": 30}
    return row("applications", **{**fields, "app_id": app_id, "customer_id": customer, "applied_at": ts(when),
                                  "status": status, **more})


@pytest.fixture(scope="module")
def ctx(spark):
    apps = [application(f"a{i}", f"c{i}", "2024-03-12 10:00:00", age=40 if i < 3 else 30,
                        industry_l2="cosmetic" if i < 5 else "dental", upload_status="4" if i < 2 else None)
            for i in range(10)]
    apps += [
        application("edge", "c10", "2024-03-08 00:00:00", 140),          # first instant of the 7-day window
        application("old", "c11", "2024-03-07 23:59:59", 160),           # outside 7 days, inside 14
        application("late", "c12", "2024-03-15 00:00:01"),               # after the observation date
        application("none", None, "2024-03-12 10:00:00"),                # no customer, still a decided row
        application("new", "c13", "2024-03-12 10:00:00", 100),           # undecided
        application("test", "c14", "2024-03-12 10:00:00", product_code="1"),
        application("few", "c1", "2024-03-12 10:00:00", store_id="s2"),
    ]
    complaint = lambda app, when, kind: row("complaints", app_id=app, created_at=ts(when), type=kind)
    case = lambda n, app, when, finding, group="P": row("investigations", case_id=n, store_id="s1", app_id=app,
                                                        closed_at=when and ts(when), finding=finding, product_group=group)
    return Context.at(empty_sources(
        spark, stores=[store("s1"), store("s2"), store("s3")], applications=apps,
        complaints=[complaint("a1", "2024-03-08 00:00:00", "merchant fraud"), complaint("a1", "2024-03-09 00:00:00", "dispute"),
                    complaint("a2", "2024-03-01 00:00:00", "student loan"), complaint("a3", "2024-03-12 00:00:00", "Merchant Dispute"),
                    complaint("\\", "2024-03-12 00:00:00", "fraud"), complaint("a4", "2024-03-15 00:00:01", "fraud")],
        investigations=[case(1, "a1", "2024-03-10 00:00:00", "identity fraud"), case(2, "a1", "2024-03-11 00:00:00", "cash-out"),
                        case(3, "a2", None, "fraud"), case(4, "a3", "2024-03-10 00:00:00", "fraud", "1"),
                        case(5, None, "2024-03-10 00:00:00", "fraud"), case(6, "a5", "2024-02-01 00:00:00", "fraud")],
        freezes=[row("freezes", store_id="s1", scope="store", frozen_at=ts("2024-03-10 00:00:00"))] * 2,
        collections=[row("collections", app_id=a, store_id="s1", entered_at=ts("2024-03-10 00:00:00"), amount_due=money(m),
                         lost_flag=lost, cashout_flag=cash, product_code=code)
                     for a, m, lost, cash, code in (("a1", 100, 1, 0, "2"), ("a2", 50, 0, 12, "2"), ("a3", 7, 0, 3, "2"),
                                                    ("a4", None, 1, 0, "2"), ("a5", 900, 1, 0, "1"), ("a6", 900, 1, 0, None))]),
        T)


def values(ctx, fn):
    return {r["store_id"]: r.asDict() for r in run(ctx, fn).collect()}


def test_applicants(ctx):
    got = values(ctx, applications.applicant_count)
    assert [got["s1"][f"applicants_{n}d"] for n in (7, 14, 30)] == [11, 12, 12]
    assert (got["s2"]["applicants_7d"], got["s3"]["applicants_7d"]) == (1, -1)


def test_shares_need_ten_applicants(ctx):
    older, cosmetic, failed = (values(ctx, f) for f in (
        applications.older_share, applications.segment_share, applications.receipt_failure_share))
    assert older["s1"]["older_share_7d"] == pytest.approx(3 / 11)
    assert cosmetic["s1"]["cosmetic_share_7d"] == pytest.approx(5 / 11)
    assert failed["s1"]["receipt_fail_14d"] == pytest.approx(2 / 12)
    assert older["s2"]["older_share_7d"] == cosmetic["s2"]["cosmetic_share_7d"] == failed["s2"]["receipt_fail_7d"] == -1


def test_approval_rate_counts_rows_without_customer(ctx):
    got = values(ctx, applications.approval_rate)
    assert got["s1"]["approval_30d"] == pytest.approx(12 / 13)
    assert got["s3"]["approval_30d"] == -1


def test_events(ctx):
    complaints, cases = values(ctx, events.complaint_count), values(ctx, events.fraud_case_count)
    assert [complaints["s1"][f"complaints_{n}d"] for n in (7, 14)] == [1, 2] and complaints["s2"]["complaints_7d"] == -1
    assert [cases["s1"][f"fraud_cases_{n}d"] for n in (7, 60)] == [1, 2] and cases["s3"]["fraud_cases_7d"] == -1
    assert values(ctx, events.store_freeze_count)["s1"]["store_freezes_7d"] == 2
    lost = values(ctx, events.lost_contact_amount)
    assert (lost["s1"]["lost_amount_7d"], lost["s2"]["lost_amount_7d"]) == (150.0, -1)


def test_idle_days_of_minus_one_give_no_ratio(spark):
    """Paid on each of the eight dates that a seven-day window touches."""
    paid = [payment(f"o{i}", "s1", f"2024-03-{8 + i:02d} {'00' if i == 7 else '10'}:00:00", 5) for i in range(8)]
    loan = row("loans", loan_id="l1", store_id="s1", app_id="a1", loan_at=ts("2024-03-12"), amount=money(50000),
               product_code="2", product_type="cardless")
    got = values(Context.at(empty_sources(spark, stores=[store("s1")], payments=paid, loans=[loan]), T), payments.idle_vs_lending)
    assert (got["s1"]["idle_per_lent_7d"], got["s1"]["lent_per_idle_7d"]) == (-1, -1)


def test_original_vocabulary(spark):
    """A made-up table in the original system's language."""
    apps = [application(f"a{i}", f"c{i}", "2024-03-12 10:00:00", product_type="无卡", industry_l2="整形",
                        item="注射" if i < 3 else "其他", amount=money(20000)) for i in range(10)]
    found = row("investigations", case_id=1, store_id="s1", app_id="a1", closed_at=ts("2024-03-12"), finding="商户欺诈",
                product_group="P", concluded_at=ts("2024-03-13"), verdict="商户欺诈")
    doubt = row("investigations", case_id=2, store_id="s1", app_id="a2", concluded_at=ts("2024-03-01"), verdict="疑似欺诈 套现")
    src = empty_sources(spark, stores=[store("s1")], applications=apps, investigations=[found, doubt])
    ctx = Context.at(src, T, CHINESE)
    keyword = values(ctx, applications.keyword_high_ticket_share)["s1"]
    assert keyword["keyword_share_7d"] == pytest.approx(0.3)
    assert values(ctx, events.fraud_case_count)["s1"]["fraud_cases_7d"] == 1
    assert [r[AS_OF] for r in profile.first_fraud_verdict(src["investigations"], CHINESE).collect()] == [dt.date(2024, 3, 13)]
