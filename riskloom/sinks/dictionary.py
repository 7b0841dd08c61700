"""The feature dictionary: labels and definitions attached to snapshot columns.

The dictionary is a table ``(feature_id, family, group, label, data_type,
definition, position)``.  Entries are matched on the upper-cased feature id;
when an id appears more than once the entry with the highest position (the
last one) wins.  Labels travel with the data as column comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_SCHEMA = ("feature_id string, family string, group string, label string, "
                     "data_type string, definition string, position int")


def latest_entries(dictionary: DataFrame) -> DataFrame:
    """One entry per upper-cased feature id: the one with the largest position."""
    fields = [c for c in dictionary.columns if c != "position"]
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in fields]), F.col("position"))
    return (dictionary.groupBy(F.upper("feature_id").alias("key")).agg(best.alias("e"))
            .select("key", "e.*"))


def attach(snapshot: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the snapshot with column comments and the matched dictionary rows.

    The dictionary side is small (one row per feature) and is collected to
    set the comments; the snapshot itself is never collected.
    """
    entries = latest_entries(dictionary)
    names = snapshot.sparkSession.createDataFrame([(c,) for c in snapshot.columns], "column_name string")
    matched = names.join(entries, F.upper("column_name") == F.col("key"), "left").drop("key")
    comments = {r["column_name"]: r["label"] for r in matched.where(F.col("label").isNotNull()).collect()}
    commented = snapshot.select(*[
        F.col(f"`{c}`").alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(f"`{c}`")
        for c in snapshot.columns])
    return commented, matched


def last_entries(catalogue: DataFrame) -> DataFrame:
    """``feature_id, family, label`` of a catalogue's last entry per upper-cased id."""
    return (catalogue.groupBy(F.upper("feature_id").alias("feature_id"))
            .agg(F.max_by(F.struct("family", "label"), "entry_no").alias("last"))
            .select("feature_id", "last.family", "last.label"))


def with_catalogue(dictionary: DataFrame, ids: dict[str, str], catalogue: DataFrame) -> DataFrame:
    """``dictionary`` with the ``catalogue_id`` of each column, and the family and label entered for it.

    ``ids`` gives the short id per snapshot column; a column that isn't entered keeps its own label.
    """
    short = catalogue.sparkSession.createDataFrame(
        [(column, i.upper()) for column, i in ids.items()], "feature_id string, catalogue_id string")
    entered = last_entries(catalogue).select(F.col("feature_id").alias("catalogue_id"),
                                             F.struct("family", "label").alias("entered"))
    return dictionary.join(short, "feature_id", "left").join(entered, "catalogue_id", "left").withColumns(
        {c: F.coalesce(f"entered.{c}", c) for c in ("family", "label")}).drop("entered")


def compare_ids(ids, catalogue: DataFrame) -> DataFrame:
    """``feature_id, status, label``: whether the catalogue, a matrix with ``ids``, or both have a feature."""
    found = catalogue.sparkSession.createDataFrame([(i,) for i in ids], "id string").select(
        F.upper("id").alias("feature_id"), F.lit(True).alias("computed")).distinct()
    entered = last_entries(catalogue.where("feature_id is not null")).withColumn("entered", F.lit(True))
    status = (F.when(F.col("computed") & F.col("entered"), "present").when(F.col("entered"), "missing")
              .otherwise("unexpected"))
    return found.join(entered, "feature_id", "full").select("feature_id", status.alias("status"), "label")
