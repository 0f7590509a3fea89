"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links``.

    ``links`` has two columns of one orderable type; direction, repeats, loops and
    nulls don't matter.  Each round hangs every node's larger neighbours below its
    smallest one, then its smaller neighbours likewise, until all components are
    stars; that takes a logarithmic number of rounds, however long the chains are.
    Every round is a written table, so lost executors cost one round at most.
    """
    one, other = links.columns
    edges = materialize(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low")).distinct(),
        spark, "links")
    before = None
    while True:
        edges = materialize(_hang_smaller(_hang_larger(edges)), spark, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")
        before = state


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("low", "node")).toDF("hub", "node")
    lowest = both.groupBy("hub").agg(F.least(F.min("node"), F.col("hub")).alias("low"))
    return both.join(lowest, "hub").where("node > hub").select("node", "low").distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "node").where("low != lowest").select("low", "lowest")
    return moved.union(lowest).toDF("node", "low").distinct()
