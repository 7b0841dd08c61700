"""Refunds matched to their payments while both tables arrive as streams.

A refund belongs to payments of the same store and order made in the seven days before it.  The two
file streams are joined on order and time: matches appear at once, and a refund without any is
reported when both streams have moved a day past it.  By then payments more than seven days older are
forgotten, so the state holds about a week, however long the streams run.

New rows may arrive up to a day late, measured by the stream that lags behind.  Each run takes in what
has arrived since the one before and resumes from the checkpoint; results are appended once.  After
the last rows, :func:`finish` moves both streams to the end of time, which reports the last refunds too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import SCHEMAS
from riskloom.sources.vocabulary import DEFAULT

LATENESS = "1 day"
MATCH_HOURS = 7 * 24
MARK = "created_at timestamp_ntz"


def _arriving(spark: SparkSession, folder: str, table: str, marks: str) -> DataFrame:
    """Successful rows of ``table`` and the marks that move the stream on, with event time and row id."""
    fields = ("order_no", "store_id", "created_at", "amount")
    rows = (spark.readStream.schema(SCHEMAS[table]).parquet(folder)
            .where(F.col("status") == DEFAULT.success_status)
            .select(*fields, F.concat_ws(":", "_metadata.file_name", "_metadata.row_index").alias("row")))
    # Marks have a key and stay in the stream up to the result: a filter would be moved before the watermark.
    ends = spark.readStream.schema(MARK).parquet(marks).withColumns({"order_no": F.lit(""), "store_id": F.lit("")})
    return (rows.unionByName(ends, allowMissingColumns=True)
            .withColumn("time", F.col("created_at").cast("timestamp")).withWatermark("time", LATENESS))


def take_in(spark: SparkSession, payments: str, refunds: str, work: str) -> None:
    """Match what has arrived in the folders ``payments`` and ``refunds`` since the last run.

    ``work`` holds the results, the checkpoint and the end marks, and belongs to this pair of streams.
    """
    marks = f"{work}/marks"
    spark.createDataFrame([], MARK).write.mode("ignore").parquet(marks)
    paid = _arriving(spark, payments, "payments", marks).drop("row").alias("p")
    refunded = _arriving(spark, refunds, "refunds", marks).alias("r")
    same = ((F.col("p.order_no") == F.col("r.order_no")) & (F.col("p.store_id") == F.col("r.store_id"))
            & (F.col("p.time") <= F.col("r.time"))
            & (F.col("p.time") >= F.col("r.time") - F.expr(f"interval {MATCH_HOURS} hours")))
    found = refunded.join(paid, same, "left").select(
        "r.row", "r.order_no", "r.store_id", F.col("r.created_at").alias("refunded_at"),
        F.col("r.amount").alias("refund_amount"), F.col("p.created_at").alias("paid_at"), F.col("p.amount").alias("paid_amount"))
    (found.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start(f"{work}/matches").awaitTermination())


def finish(spark: SparkSession, payments: str, refunds: str, work: str) -> None:
    """Report what still waits, once both streams have ended."""
    spark.sql("select timestamp_ntz'9999-01-01' created_at").write.mode("append").parquet(f"{work}/marks")
    take_in(spark, payments, refunds, work)


def matched_refunds(spark: SparkSession, work: str) -> DataFrame:
    """Each refund reported so far with its latest payment; NULL where it has none."""
    refund = ["order_no", "store_id", "refunded_at", "refund_amount"]
    latest = F.max(F.struct("paid_at", "paid_amount")).alias("payment")
    return spark.read.parquet(f"{work}/matches").where("row is not null").groupBy("row", *refund).agg(latest).select(*refund, "payment.*")
