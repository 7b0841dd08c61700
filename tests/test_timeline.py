"""The newest fact before an event, sweeps over intervals and streamed refunds on small made-up rows."""

import random

from riskloom.operators.timeline import latest_before, peak_overlap
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming.refund_matching import finish, matched_refunds, take_in
from tests.fixtures import money, payment, refund, ts


def test_newest_fact_before_each_event(spark):
    """One busy key over many days, equal instants, NULL keys and times, and a column named like the helper's."""
    rng = random.Random(1)
    at = lambda: ts(f"2024-0{rng.randrange(1, 4)}-{rng.randrange(1, 28):02} 0{rng.randrange(3)}:00:00")
    events = [(i, rng.choice(["a", "a", "a", "b", None]), at() if i % 9 else None, "x") for i in range(150)]
    facts = [(rng.choice(["a", "a", "b", None]), at(), rng.choice([None, 1.0, 2.0])) for _ in range(60)]
    found = latest_before(spark.createDataFrame(events, "id int, k string, t timestamp_ntz, at string"),
                          spark.createDataFrame(facts, "k string, seen timestamp_ntz, v double"), "k", "t", "seen", "v")
    got = {r.id: r.found and tuple(r.found) for r in found.collect()}
    for i, key, time, _ in events:
        before = [(t, v is not None, v) for k, t, v in facts if k == key is not None and time and t < time]
        best = max(before, default=None, key=lambda x: (x[0], x[1], x[2] or 0))
        assert got[i] == (best and (best[0], best[2]))
    assert found.columns == ["id", "k", "t", "at", "found"]


def test_peak_of_overlapping_intervals(spark):
    rows = [("a", "2024-01-01", "2024-01-05", 5), ("a", "2024-01-03", "2024-01-04", 5), ("a", "2024-01-05", None, 5),
            ("a", "2024-01-06", None, None), ("a", "2024-01-07", "2024-01-09", 5), ("a", "2024-01-02", "2024-01-02", 99),
            ("b", "2024-01-01 10:00:00", "2024-01-01 12:00:00", -4)]
    df = spark.createDataFrame([(k, ts(s), e and ts(e), money(a)) for k, s, e, a in rows],
                               "k string, s timestamp_ntz, e timestamp_ntz, a decimal(18,2)")
    assert {r.k: tuple(r)[1:] for r in peak_overlap(df, "k", "s", "e", "a").collect()} == {
        "a": (money(10), ts("2024-01-03"), 2), "b": (money(0), ts("2024-01-01 12:00:00"), 0)}
    assert {r.k: tuple(r)[1:] for r in peak_overlap(df, "k", "s", "e", "a", at_starts=True).where("k = 'b'").collect()} == {
        "b": (money(-4), ts("2024-01-01 10:00:00"), 1)}


def test_refunds_are_reported_a_day_after_they_were_made(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("payments", "refunds", "work")]

    def arrive(payments, refunds):
        for folder, table, rows in zip(folders, ("payments", "refunds"), (payments, refunds)):
            spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(folder)
        take_in(spark, *folders)
        return sorted((r.order_no, r.paid_amount) for r in matched_refunds(spark, folders[2]).collect())

    first = arrive([payment("o1", "s", "2024-03-01 10:00:00", 5), payment("o1", "s", "2024-03-02 10:00:00", 7),
                    payment("o2", "s", "2024-02-01 10:00:00", 9)],
                   [refund("o1", "s", "2024-03-02 10:00:00", 1), refund("o1", "s", "2024-03-02 10:00:00", 1),
                    refund("o2", "s", "2024-03-02 11:00:00", 1)])
    assert first == [("o1", money(7))] * 2  # o2 was paid too long ago, but its payment might still arrive
    second = arrive([payment("o3", "s", "2024-03-05 10:00:00", 3)], [refund("o3", "other", "2024-03-05 10:00:00", 2)])
    assert second == [("o1", money(7))] * 2 + [("o2", None)]
    finish(spark, *folders)
    assert [(r.order_no, r.paid_at) for r in matched_refunds(spark, folders[2]).where("order_no = 'o3'").collect()] == [("o3", None)]
