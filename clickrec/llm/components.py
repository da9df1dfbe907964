"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.llm.hot_keys import join_hot
from clickrec.session import reliable_checkpoint


def _towards_smallest(edges: DataFrame, centre: str) -> DataFrame:
    """Each edge with the smallest node seen around its ``centre`` end ("high" or "low")."""
    if centre == "high":
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
    else:
        around = edges.select(F.col("low").alias("node"), F.col("low").alias("other")).union(
            edges.select("high", "low"))
        least = around.groupBy("node").agg(F.min("other").alias("least")).withColumnRenamed("node", "low")
    return join_hot(edges, least, centre)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and self-links don't
    matter. Returns (node, root) for every node with a link to another one, roots included.

    Every round hangs each node's larger neighbours, then its smaller ones, under the smallest
    neighbour. The rounds needed grow with the logarithm of the number of nodes. A node with very
    many links only takes part in grouped minima and joins, which Spark combines early and splits.
    Each round's edges go to the checkpoint folder, so a lost executor replays one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    edges, before = reliable_checkpoint(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        large = _towards_smallest(edges, "low").select("high", F.col("least").alias("low"))
        around = _towards_smallest(large.distinct(), "high")
        small = around.select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")).select("e.*")
        edges = reliable_checkpoint(small.where("high <> low").distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
