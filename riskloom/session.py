"""Session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects.  Adaptive execution re-plans joins
# and coalesces partitions at runtime and splits skewed join partitions, which
# matters because one store can hold a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Building the feature matrix makes thousands of Column calls on the
    # driver; capturing the Python call site of each one dominates plan
    # construction time, so it is switched off.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming daily totals keep one state key per store and day; RocksDB
    # keeps that state on local disk with changelog checkpoints instead of in
    # executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this package relies on.

    On a cluster the session normally comes from the platform; call
    :func:`configure` on it instead.
    """
    builder = (SparkSession.builder.master(master).appName("riskloom")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings of :data:`RECOMMENDED_CONF` to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; jobs that write
    intermediate tables or streaming checkpoints put them there so that a lost
    executor never loses the only copy.  A random suffix keeps concurrent runs
    apart.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
