"""Connected components of a link table, as joins and minima over its nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.llm.storage import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs every larger neighbour of a node on the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbours on the smallest of them. Links run from large to small."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); component is the smallest node reachable.

    Alternates two star operations until the links stop changing; each keeps
    the components and the number of links at most, and a few passes suffice
    even for long chains. A node with very many links is reduced by a partial
    minimum and joined with skew handling; links are never gathered in one
    place. Repeated links and links of a node with itself are allowed.
    """
    current = work.table(f"{name}-0", links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                                   F.least("a", "b").alias("b")).distinct())
    before, step = None, 0
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before, step = mark, step + 1
        current = work.table(f"{name}-{step}", _small_star(_large_star(current)))
        work.drop(f"{name}-{step - 1}")
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
