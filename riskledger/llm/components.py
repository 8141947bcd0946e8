"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.common import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns node, component.

    ``links`` has columns ``a`` and ``b`` (64-bit integers). Each round, every
    node joins the neighbour (or itself) that comes first in an order drawn
    anew for the round, and the joined nodes become one. A round removes a
    constant share of the nodes on average, whatever the graph's shape, so
    chains and stars of any size end after a number of rounds that grows with
    the logarithm of the node count. ``component`` is some node of the component.
    """
    links = keep(links.where("a <> b").select("a", "b").distinct(), "links")
    joined = keep(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                  .withColumn("component", F.col("node")), "components")
    turn = 0
    while links.head(1):
        turn += 1
        order = F.xxhash64("b", F.lit(turn))
        both = links.union(links.select("b", "a"))
        first = keep(both.groupBy("a").agg(F.min(F.struct(order.alias("h"), "b")).alias("m"))
                     .select(F.col("a").alias("old"),
                             F.when(F.struct(F.xxhash64("a", F.lit(turn)), F.col("a")) < F.struct("m.h", "m.b"),
                                    F.col("a")).otherwise(F.col("m.b")).alias("new")), "joins")
        joined = keep(joined.join(first, joined["component"] == first["old"], "left")
                      .select("node", F.coalesce("new", "component").alias("component")), "components")
        ends = first.select(F.col("old").alias("a"), F.col("new").alias("na"))
        others = first.select(F.col("old").alias("b"), F.col("new").alias("nb"))
        links = keep(links.join(ends, "a").join(others, "b").where("na <> nb")
                     .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct(), "links")
    return joined
