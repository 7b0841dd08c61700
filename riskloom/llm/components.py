"""Connected components of a graph held in a table, by repeated local contraction.

In each round every node joins the neighbour (or itself) with the smallest hash, and edges are
redrawn between the joined nodes.  A constant share of the nodes vanishes per round whatever the
graph's shape, so long chains and large stars both end after a few rounds.  Nodes' minima are
combined before the shuffle, and the rows of a node that holds a large share of them are spread over
many tasks, so a node with very many edges is no hot key.  Only numbers of rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import saved


SLICES = 1000  # a node with more than this part of the rows is broadcast


def _moved(rows: DataFrame, key: str, spread_by: str, parents: DataFrame, counted: DataFrame) -> DataFrame:
    """``rows`` with the node in ``key`` replaced by its parent, where it has one.

    Nodes that hold more than one in ``SLICES`` of the rows of ``counted`` are fewer than ``SLICES``.  So
    they are broadcast with their parents, and their rows pass the join on the others under a key that
    also depends on the column ``spread_by``.
    """
    often = counted.groupBy(F.col(key).alias("node")).count().where(F.col("count") * SLICES > counted.count())
    known = parents.join(F.broadcast(often), "node", "left_semi")
    hubs = often.join(F.broadcast(known), "node", "left").select(
        F.col("node").alias(key), F.coalesce("parent", "node").alias("hub"))
    others = parents.select(F.col("node").alias(key), F.col("parent").alias("home"), F.xxhash64("node").alias("place"))
    # A constant in place of the hash would be folded away, and with it the spreading.
    place = F.when(F.col("hub").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(key, spread_by))
    found = rows.join(F.broadcast(hubs), key, "left").withColumn("place", place).join(others, [key, "place"], "left")
    return found.withColumn(key, F.coalesce("hub", "home", key)).select(rows.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b`` of one type; order doesn't matter).

    ``component`` is one of the component's nodes, the same for all of them.  Loops and repeated
    edges are allowed; rows with a NULL end are ignored; no edges give no rows.
    """
    edges = saved(edges.where("a < b or a > b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        seed = F.lit(len(rounds))
        ranked = lambda c: F.struct(F.xxhash64(c, seed).alias("rank"), F.col(c).alias("node"))
        ends = edges.select(F.col("a").alias("node"), ranked("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), ranked("a").alias("other")))
        joined = saved(ends.groupBy("node").agg(F.min("other").alias("other"))
                       .select("node", F.least("other", ranked("node"))["node"].alias("parent")), "parents")
        rounds.append(joined)
        ends = _moved(_moved(edges, "a", "b", joined, edges), "b", "a", joined, edges)
        edges = saved(ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back, as each holds far fewer nodes than the one before.
    found = rounds.pop()
    while rounds:
        earlier = rounds.pop()
        found = _moved(earlier, "parent", "node", saved(found, "components"), earlier)
    return found.withColumnRenamed("parent", "component")
