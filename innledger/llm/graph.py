"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.session import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: columns node and root.

    `edges` has two integer columns, a and b, in any order; nodes without an edge are not in the
    result. Large-star and small-star steps alternate until nothing changes, which takes a number
    of steps that grows with the logarithm of the graph. Minima are aggregated before each shuffle
    and joined back, so no task holds all neighbours of a node. Each step is written to the shared
    work folder: a lost executor costs a re-read, never the steps before.
    """
    current = materialize(
        spark,
        edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                current.select("v", "v").distinct()
            )
        state = seen
        # Large star: every neighbour above a node is tied to the smallest one around that node.
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: the neighbours below a node, and the node, are tied to the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = materialize(spark, small.union(lowest).distinct(), "components")
