"""Running per-store daily totals of successful payments, maintained from a stream.

The payments table, one Parquet file or a folder of part files, is read as
an unbounded file stream.  A stateful
aggregation keeps one running total per ``(store_id, day)``; there is no
watermark, because a payment posted long after its day must still update
that day (the state is bounded by stores times days, not by rows, and the
package's session settings keep it in the RocksDB state store).  Each
micro-batch emits only the keys it changed ("update" mode) and
``foreachBatch`` appends them as a new epoch folder of the result table, so
a replayed epoch overwrites itself and the job restarts from its checkpoint
after a failure.  The current value of a key is the row of its newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import SCHEMAS
from riskloom.sources.vocabulary import DEFAULT


def daily_totals(stream: DataFrame, success: str = DEFAULT.success_status) -> DataFrame:
    ok = stream.where(F.col("status") == success)
    return ok.groupBy("store_id", F.to_date("created_at").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total"),
        F.count(F.lit(1)).alias("payments"))


def start(spark: SparkSession, payments: str, output: str, checkpoint: str,
          bytes_per_batch: int = 64 << 30, available_now: bool = True):
    """Start the stream; returns the running query (``awaitTermination`` to wait).

    A micro-batch takes as many new files as fit ``bytes_per_batch``, at least one.
    """
    # A file stream takes a plain path for a folder; as a pattern the path may also name a single file.
    payments = payments.rstrip("/")
    payments = f"{payments[:-1]}[{payments[-1]}]"
    stream = (spark.readStream.schema(SCHEMAS["payments"]).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(payments))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .parquet(f"{output.rstrip('/')}/epoch={epoch_id}"))

    writer = (daily_totals(stream).writeStream.outputMode("update").foreachBatch(write_epoch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, output: str) -> DataFrame:
    """The latest value of every ``(store_id, day)`` in the result table."""
    epochs = spark.read.parquet(output)
    newest = F.max_by(F.struct("total", "payments"), "epoch").alias("v")
    return epochs.groupBy("store_id", "day").agg(newest).select("store_id", "day", "v.total", "v.payments")
