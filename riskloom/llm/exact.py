"""Exact deduplication with a separate path for heavy hitters.

Texts are equal when they are identical after lower-casing A-Z; of equal texts the row with the
largest id stays.  A few texts may be copied into a large share of all rows, and a plain shuffle on
the digest would send each of them to a single task.  So a Misra-Gries summary
(``DataFrameStatFunctions.freqItems``) first names every digest that may hold more than ``support``
of the rows, an exact count verifies them, and their winners -- at most ``1 / support`` rows -- are
broadcast and applied where the rows lie.  Only the remaining digests are shuffled, and none of
their groups exceeds ``support`` of the table.

Defined results: a NULL text counts as empty; empty texts equal each other; a NULL id loses against
any other; an empty table gives an empty result; extra columns are carried along untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import lower_ascii, saved

SUPPORT = 1e-4


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(lower_ascii(text).cast("binary"), 256)


def heavy_winners(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``(digest, keep_id, group_size)`` of the digests held by more than ``support`` of the rows.

    ``digests`` has ``id`` and ``digest``.  Misra-Gries never misses such a digest but may name
    others; the exact counts leave those out, so there are fewer than ``1 / support`` rows.
    """
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    named = keyed.stat.freqItems(["key"], support).select(F.explode("key_freqItems").alias("key"))
    least = digests.agg(F.count("*") * F.lit(support)).scalar()
    return (keyed.join(F.broadcast(named), "key", "left_semi")
            .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .where((F.col("group_size") > least) & (F.col("group_size") > 1)))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """One row per document: ``id, digest, keep_id, group_size``."""
    digests = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    heavy = saved(heavy_winners(digests, support), "heavy-digests")
    same_text = Window.partitionBy("digest")
    light = (digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
             .select("id", "digest", F.max("id").over(same_text).alias("keep_id"),
                     F.count("*").over(same_text).alias("group_size")))
    return light.unionByName(digests.join(F.broadcast(heavy), "digest"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          support: float = SUPPORT) -> DataFrame:
    """``docs`` with one whole row left of each text: the one with the largest id."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    heavy = saved(heavy_winners(saved(rows.select("id", "digest"), "digests"), support), "heavy-digests")
    left = (rows.join(F.broadcast(heavy.select("digest", "keep_id")), "digest", "left")
            .where(F.col("keep_id").isNull() | (F.col("id") == F.col("keep_id"))))
    newest = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    return left.withColumn("place", F.row_number().over(newest)).where("place = 1").select("row.*")
