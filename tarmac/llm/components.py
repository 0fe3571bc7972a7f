"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tarmac.llm.stored import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Join each node's neighbours (the larger or the smaller ones) to the
    smallest of its neighbourhood."""
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if larger_only:
        ends = ends.union(ends.select("other", "node"))
    least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    joined = ends.join(least, "node")
    moved = joined.where("other > node") if larger_only else joined.select("node", "least", "other").union(least.select("node", "least", F.col("node")))
    return moved.select(F.col("other").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links`` (columns ``a`` and ``b``),
    ``component`` being the smallest node reachable.

    Alternates between linking larger and smaller neighbours to the least node
    until nothing changes; each pass shuffles links, never a whole component."""
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
        links = stored(_star(_star(links, True), False), "links")
