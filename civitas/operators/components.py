"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civitas.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node with the smallest node around it:
    its larger neighbours (``larger``), or itself and its smaller ones."""
    if larger:
        around = edges.union(edges.select("v", "u")).toDF("u", "v")
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = around.join(lowest, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node that ``links`` ties to another one.

    ``links`` has two columns of one orderable type; ``component`` is the
    smallest node that can be reached.  Large-star and small-star rounds turn
    each component into one star in a number of rounds that grows with the
    logarithm of its size, and edges never outnumber the first ones.  Every
    round is written to the shared checkpoint folder.  A node's rows are only
    aggregated or joined with one row, so a hub may be split between tasks.
    """
    ends = links.toDF("u", "v").where("u is not null and v is not null and u <> v")
    edges = cut_lineage(ends.distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = cut_lineage(_stars(_stars(edges, larger=True), larger=False))
    return edges.toDF("id", "component").union(
        edges.select("v", "v").distinct().toDF("id", "component")
    )
