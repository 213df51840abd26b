"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gmvkit.llm.tables import staged


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest node in its neighbourhood.

    ``larger_only`` moves the neighbours above the node, over edges read in
    both directions; otherwise each node and its smaller neighbours move.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        near = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    else:
        near = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = near.groupBy("node").agg(F.min("other").alias("smallest")) \
        .withColumn("smallest", F.least("smallest", "node"))
    joined = near.join(smallest, "node")
    if larger_only:
        moved = joined.where("other > node").select(F.col("smallest").alias("low"), F.col("other").alias("high"))
    else:
        moved = joined.select(F.col("smallest").alias("low"), F.col("other").alias("high")) \
            .unionByName(smallest.select(F.col("smallest").alias("low"), F.col("node").alias("high")))
    return moved.where("low < high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every node in ``edges(low, high)``; the smallest id names it.

    Alternates two local moves until each component is a star around its
    smallest node.  Every step is an aggregate and an equi-join, and its result
    is written to the shared folder.
    """
    edges = staged(edges.where("low < high").select("low", "high").distinct(), "component-edges")
    mark = None
    while True:
        check = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if check == mark:
            break
        mark = check
        edges = staged(_toward_smallest(_toward_smallest(edges, True), False), "component-edges")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")) \
        .unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
