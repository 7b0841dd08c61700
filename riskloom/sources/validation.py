"""Validation of the source tables: standing filters and quarantine rules.

Every table is read with its declared schema.  A row is *kept* when it passes
the table's standing filter (the rows the features use) and *quarantined*
when it breaks a promise of the extract: a NULL in a column the table
promises to fill, or an event time after the extract instant.  A row can be
both.  Rows are written once, partitioned by outcome, with the failed rules.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import EVENT_TIME, REQUIRED, TABLE_NAMES, Sources
from riskloom.sources.vocabulary import DEFAULT, Vocabulary

# The instant the extract was taken; later event times are suspect.
EXTRACT_AT = dt.datetime(2025, 1, 1)


def _contains_any(c: Column, words) -> Column:
    return reduce(lambda a, w: a | c.contains(w), words, F.lit(False))


def standing_filter(table: str, v: Vocabulary = DEFAULT) -> Column:
    """Rows of ``table`` the features use; SQL semantics, so NULL comparisons fail."""
    col = F.col
    not_test = col("product_code") != v.test_product_code
    rules = {
        "payments": col("status") == v.success_status,
        "refunds": col("status") == v.success_status,
        "applications": not_test,
        "loans": not_test,
        "collections": not_test & (col("cashout_flag").isin(*v.cashout_flags) | (col("lost_flag") == v.lost_flag)),
        "complaints": (col("app_id") != v.junk_app_id) & _contains_any(col("type"), v.complaint_words),
        "investigations": (col("product_group") != v.test_product_code)
        & _contains_any(col("finding"), v.fraud_findings),
        "freezes": (col("scope") != v.order_scope) | (col("product_group") != v.test_product_code),
    }
    return F.coalesce(rules.get(table, F.lit(True)), F.lit(False))


def failed_rules(table: str, extract_at: dt.datetime = EXTRACT_AT) -> Column:
    """Comma-separated broken promises of a row, NULL when there are none."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED.get(table, ())]
    if table in EVENT_TIME:
        t = EVENT_TIME[table]
        checks.append(F.when(F.col(t) > F.lit(extract_at), F.lit(f"future:{t}")))
    joined = F.concat_ws(",", *checks)
    return F.when(joined != "", joined)


def annotate(df: DataFrame, table: str, vocab: Vocabulary = DEFAULT) -> DataFrame:
    kept = standing_filter(table, vocab)
    rule = failed_rules(table)
    outcome = (F.when(kept & rule.isNotNull(), F.lit("kept_quarantined"))
               .when(kept, F.lit("kept")).when(rule.isNotNull(), F.lit("quarantined"))
               .otherwise(F.lit("dropped")))
    return df.withColumn("failed_rule", rule).withColumn("outcome", outcome)


def _count_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("outcome").isin("kept", "kept_quarantined")).alias("rows_kept"),
        F.count_if(F.col("failed_rule").isNotNull()).alias("rows_quarantined"),
    ]


def validate(sources: Sources, target: str | None = None, tables=TABLE_NAMES,
             vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Counts per table; with ``target``, kept and quarantined rows are written under it.

    When writing, the counts are observed metrics of the write itself, so each
    table is scanned once.  The write has no shuffle, so every partition's
    metrics are applied exactly once even when a task is retried.
    """
    spark: SparkSession = sources.spark
    counts = []
    measured = []
    for name in tables:
        annotated = annotate(sources[name], name, vocab)
        if target:
            seen = Observation(f"validate_{name}")
            (annotated.observe(seen, *_count_columns()).where(F.col("outcome") != "dropped")
             .write.mode("overwrite").partitionBy("outcome").parquet(f"{target.rstrip('/')}/{name}"))
            m = seen.get
            measured.append((name, m["rows_read"], m["rows_kept"], m["rows_quarantined"]))
        else:
            counts.append(annotated.agg(*_count_columns()).select(F.lit(name).alias("table_name"), "*"))
    if measured:
        out = spark.createDataFrame(measured, "table_name string, rows_read long, rows_kept long, "
                                              "rows_quarantined long")
    else:
        out = reduce(DataFrame.unionByName, counts)
    return out.select("table_name", *[F.col(c).cast("bigint").alias(c)
                                      for c in ("rows_read", "rows_kept", "rows_quarantined")])
