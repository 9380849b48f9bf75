"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored


def to_smallest_neighbour(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to its smallest one (or itself), instead of to the node.

    With `larger_only`, only larger neighbours move; else the smaller ones and the
    node itself do.  Either keeps the components as they are.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = links.join(smallest, "a")
    moved = near.where("b > a") if larger_only else near.unionByName(smallest.withColumn("b", F.col("a")))
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the component's smallest node.

    `links` has the long columns a and b.  Each round turns components into
    flatter stars and is written out, so no task and no driver holds a
    component, and rounds grow with the logarithm of its width.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = stored(to_smallest_neighbour(to_smallest_neighbour(links, True), False), "links")
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
