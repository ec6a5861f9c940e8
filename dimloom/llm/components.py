"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones. Links only ever
move towards the smallest node of a component, so the number of rounds grows
with the logarithm of a component's width. Both steps are an aggregation, which
combines before the shuffle, and a join, which Spark can split where one node
has very many links; no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.workspace import ensure_rdd_checkpoint_dir

MAX_ROUNDS = 60


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node (the larger ones, or the smaller ones) to its smallest."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint, not null); root is the smallest node reachable.

    Links of a node to itself are ignored. An empty table gives an empty one.
    """
    ensure_rdd_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    for _ in range(MAX_ROUNDS):
        links = _towards_smallest(_towards_smallest(links, larger=True), larger=False).checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
