"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.work import written


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the least node around it.

    ``links`` has one row (node, other) per direction that counts.  The least
    neighbour is found with partial sums of work in every task, so a node with
    very many links gathers them nowhere.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    out = links.join(least, "node")
    if larger_only:
        return out.filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    moved = out.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.select("node", F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """The least ``node`` reachable (``root``) from each node of ``links`` (node, other: long).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until
    the links no longer change: then every node points at the root of its
    component.  Each round is written to the shared folder.  Roots and nodes
    without links have no row.
    """
    state = lambda x: x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    links = written(links.filter("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _stars(both, True).distinct()
        links = written(_stars(large, False).filter("node <> other").distinct(), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select("node", F.col("other").alias("root"))
