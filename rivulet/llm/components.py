"""Connected components of a link table, by repeated star contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two columns of node ids in any direction.  A round hangs
    every node's larger neighbours, then its smaller ones, below the smallest
    of them, so chains shorten quickly; rounds go on until every node hangs
    directly below its root.  Smallest neighbours are found by grouping with
    partial sums, and joined back from a written table, so a node with very
    many links is no single task's work.  Nodes without a link to another
    node are not in the result; neither are links with a null.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .distinct(), "links")
    while True:
        low = saved(edges.groupBy("node").agg(F.min("root").alias("low"), F.count("*").alias("n")), "low")
        inner = edges.join(low.select(F.col("node").alias("root")), "root", "left_semi")
        if low.where("n > 1").isEmpty() and inner.isEmpty():
            return edges
        small = _hung(edges, low)
        both = saved(small.union(small.select("root", "node")).toDF("node", "root"), "both")
        low = saved(both.groupBy("node").agg(F.least("node", F.min("root")).alias("low")), "low")
        edges = saved(both.where("root > node").join(low, "node")
                      .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct(), "links")


def _hung(edges: DataFrame, low: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, below the smallest of these."""
    moved = edges.join(low.select("node", "low"), "node").where("root != low").select("root", "low")
    return low.select("node", "low").union(moved).toDF("node", "root").distinct()
