"""Connected components of a graph given by its links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import written


def components(links: DataFrame) -> DataFrame:
    """Map each node of `links` (a long, b long) to the smallest node it is connected with.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its smallest neighbour, then each node's smaller neighbours are. Every step keeps the
    components, at most the number of links, and its result on shared storage. Rounds grow
    with the logarithm of the longest chain. Returns (node, root) for nodes that are not
    their own root; self-links and repeated links change nothing, and no link gives no row.
    """
    step = written(_ordered(links.select("a", "b")), "links")
    state = _state(step)
    while state[0]:
        step = written(_to_smallest(_to_smallest(step, both_ways=True), both_ways=False), "links")
        before, state = state, _state(step)
        if state == before:
            break
    return step.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node `a` to the smaller node `b`."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest of the node and its neighbours.

    With `both_ways` only larger neighbours move, otherwise only smaller ones and the node.
    """
    if both_ways:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return _ordered(moved)
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least.select("a", F.col("least").alias("b"))))
