"""Assembly of features from shared per-source aggregates.

A feature function declares what it needs instead of building its own
aggregation: named aggregate expressions over a shared source (the daily
payment buckets, the customer flags, the loans, ...) and, where an aggregate
cannot express it, a precomputed frame keyed by anchor.  It returns its
output columns as expressions over those names.

:class:`Parts` collects the declarations of any number of features and
builds **one** ``groupBy(store_id, as_of)`` per source (split into chunks so
whole-stage code generation stays on), joins them to the anchors and
evaluates every output column in one ``select``.  A single query and the
300-column matrix therefore share one code path, and the matrix reads each
source once per aggregate chunk rather than once per feature.

The aggregates of one frame travel through the joins as a single struct, which
a join copies as one block; hundreds of separate columns would be copied one by
one in each of some twenty joins.  A materialising context saves the joined rows
in that form, as Spark would otherwise unpack a struct before the joins when any
of its fields goes unused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.plans.context import K, Context

# Aggregates per groupBy; below spark.sql.codegen.maxFields (100) with room for keys.
CHUNK = 80

Feature = Callable[[Context, "Parts"], list[Column]]


class Parts:
    def __init__(self, ctx: Context):
        self.ctx = ctx
        self.aggs: dict[str, dict[str, Column]] = {}
        self.frames: dict[str, Callable[[], DataFrame]] = {}

    def agg(self, source: str, name: str, expr: Callable[[], Column]) -> Column:
        """Declare an aggregate over ``source`` rows as ``name``; return its output column.

        ``expr`` is a function building the expression; it runs only the first
        time a name is declared, so features sharing an aggregate build it once.
        """
        full = f"{source}__{name}"
        declared = self.aggs.setdefault(source, {})
        if full not in declared:
            declared[full] = expr()
        return F.col(full)

    def frame(self, name: str, builder: Callable[[], DataFrame]) -> None:
        """Declare a precomputed frame keyed by ``(store_id, as_of)``; its columns must be unique."""
        self.frames.setdefault(name, builder)

    def build(self) -> DataFrame:
        frames = []
        for source, exprs in self.aggs.items():
            rows = self.ctx.source(source)
            items = list(exprs.items())
            for i in range(0, len(items), CHUNK):
                chunk = items[i:i + CHUNK]
                frames.append(rows.groupBy(*K).agg(*[e.alias(n) for n, e in chunk]))
        frames += [builder() for builder in self.frames.values()]
        values = [[c for c in f.columns if c not in K] for f in frames]
        packed = [f.select(*K, F.struct(*cols).alias(f"part_{i}")) for i, (f, cols) in enumerate(zip(frames, values))]
        return self.ctx.stage(self.ctx.finish(*packed)).select(
            *K, *[F.col(f"part_{i}")[c].alias(c) for i, cols in enumerate(values) for c in cols])


def run(ctx: Context, *features: Feature) -> DataFrame:
    """Evaluate features for every anchor: ``(store_id, as_of, outputs...)``."""
    parts = Parts(ctx)
    outputs = [c for f in features for c in f(ctx, parts)]
    return parts.build().select(*K, *outputs)
