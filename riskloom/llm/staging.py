"""Intermediate tables in the cluster's shared folder, and the text conventions all operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_dir

# A word is a run of anything but the six ASCII white-space characters.  Python's ``bytes.split()``
# splits at exactly these, and ``bytes.lower()`` lower-cases exactly A-Z.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``spark.checkpoint.dir`` and read it back.

    The table cuts the lineage: what follows survives a lost executor without recomputing ``df``,
    and non-deterministic row numbers in ``df`` are frozen.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL becomes the empty text.

    Pure ASCII text takes Spark's fast ``lower``; ``translate`` handles the rest.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def key_runs(batches):
    """Arrow tables that hold every run of equal values in the first column whole.

    ``batches`` come sorted by that column; a run that spans batches is put together.  Yields each
    table with the bounds of its runs.
    """
    waiting, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        cut = int(changes[-1]) if len(changes) else 0
        if waiting and (cut or keys[0] != key):
            yield _with_bounds(waiting + [batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield _with_bounds([batch.slice(0, cut)])
        waiting, key = waiting + [batch.slice(cut)], keys[-1]
    if waiting:
        yield _with_bounds(waiting)


def _with_bounds(batches):
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(0).to_numpy()
    starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
    return table, starts, np.r_[starts[1:], len(keys)]
