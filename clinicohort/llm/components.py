"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort.llm.common import kept


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (``large``) or smaller neighbours on the least of its neighbourhood.

    The least neighbour is an aggregate joined back, so a node with very many links is never gathered.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    around = both if large else both.where(F.col("b") < F.col("a"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.where(F.col("b") > F.col("a")) if large else around
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        hung = hung.union(least.select("a", F.col("m").alias("b")))
    return hung.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its least node.

    Runs until the links no longer change, which takes a logarithmic number of passes; each pass is
    checkpointed. Without links the result is empty.
    """
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = kept(links.where(F.col("a") != F.col("b")))
    before = state(links)
    while before[0]:
        links = kept(_star(_star(links, large=True), large=False))
        after = state(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b"), F.col("b")).distinct())
