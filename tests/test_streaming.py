"""The streaming daily inflow: late rows update their day; restarts resume from the checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from riskloom.sources.tables import SCHEMAS
from riskloom.streaming import daily_inflow
from tests.fixtures import payment


def publish(spark, rows, root, src, name):
    """Write rows as one Parquet file and move it into the stream's folder in one step."""
    staging = os.path.join(root, f"staging-{name}")
    spark.createDataFrame(rows, SCHEMAS["payments"]).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.rename(os.path.join(staging, part), os.path.join(src, f"{name}.parquet"))


def test_late_rows_update_their_day_and_restart_resumes(spark):
    root = tempfile.mkdtemp(prefix="riskloom-stream-")
    src, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    os.makedirs(src)
    # Made-up payments: the third file brings a late row for the first day.
    batches = [
        [payment("a", "s1", "2024-01-01 10:00:00", 100), payment("b", "s1", "2024-01-01 11:00:00", None),
         payment("c", "s2", "2024-01-01 12:00:00", 5, "F")],
        [payment("d", "s1", "2024-01-02 09:00:00", 50), payment("d", "s1", "2024-01-02 09:00:00", 50)],
        [payment("e", "s1", "2024-01-01 23:00:00", 7)],
    ]
    for i, rows in enumerate(batches[:2]):
        publish(spark, rows, root, src, f"payments-{i}")
    daily_inflow.start(spark, src, out, ckpt, bytes_per_batch=1).awaitTermination()
    first = {(r.store_id, str(r.day)): (float(r.total), r.payments)
             for r in daily_inflow.current(spark, out).collect()}
    assert first == {("s1", "2024-01-01"): (100.0, 2), ("s1", "2024-01-02"): (100.0, 2)}
    publish(spark, batches[2], root, src, "payments-2")
    daily_inflow.start(spark, src, out, ckpt).awaitTermination()
    second = {(r.store_id, str(r.day)): (float(r.total), r.payments)
              for r in daily_inflow.current(spark, out).collect()}
    assert second == {("s1", "2024-01-01"): (107.0, 3), ("s1", "2024-01-02"): (100.0, 2)}


def test_stream_equals_batch_totals(spark):
    from tests.conftest import sf_dir
    root = tempfile.mkdtemp(prefix="riskloom-stream-")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    daily_inflow.start(spark, os.path.join(sf_dir("sf0.001"), "payments.parquet"), out, ckpt).awaitTermination()
    got = daily_inflow.current(spark, out)
    pay = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "payments.parquet"))
    want = pay.where("status = 'S'").groupBy("store_id", F.to_date("created_at").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total"),
        F.count(F.lit(1)).alias("payments"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_reads_a_folder_of_part_files(spark):
    from riskloom import jobs
    root = tempfile.mkdtemp(prefix="riskloom-stream-")
    rows = [payment(f"o{i}", "s1", "2024-01-01 10:00:00", 10) for i in range(6)]
    spark.createDataFrame(rows, SCHEMAS["payments"]).repartition(3).write.parquet(os.path.join(root, "payments.parquet"))
    got = jobs.streaming_daily_inflow(spark, root, os.path.join(root, "out"), os.path.join(root, "ckpt")).collect()
    assert [(r.store_id, float(r.total), r.payments) for r in got] == [("s1", 60.0, 6)]
