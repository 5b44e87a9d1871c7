"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Each round moves links towards smaller nodes: first every larger neighbour of a node is linked to
    the smallest one (halving chains), then every node's smaller neighbours are. In the end each node
    has one link, to the smallest node of its component. Minima are taken in each task before the
    shuffle. Minima and links are written to shared storage: this cuts lineage, and a join that reads
    both from files can split a node with very many links over tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links, before = _round_table(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a")).toDF("node", "other")
        lowest = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")), "lowest")
        larger = both.where("other > node").join(lowest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        links = _round_table(larger)
        lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        smaller = links.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.a", "l.b").where("a != b")
        links = _round_table(smaller)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.toDF("node", "component").union(roots).distinct()


def _round_table(links: DataFrame) -> DataFrame:
    return stored(links.distinct(), "links")
