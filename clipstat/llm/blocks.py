"""Comparing all members of a group with each other without gathering the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: str, member: str, blocks: Column, bins: int) -> DataFrame:
    """Deals each group's members into ``blocks`` blocks and sends each pair of blocks to one bin.

    Every two members of a group meet in exactly one pair of blocks: two of
    one block in (i, i), others in (i, j) with i < j. Adds ``low`` and ``high``
    (the pair), ``block`` (the row's own) and ``bin``, the key to group by: it
    holds many small groups, or one pair of blocks of a large one.
    """
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda j: F.struct(F.least("block", j).alias("low"), F.greatest("block", j).alias("high")))
    dealt = (rows.withColumn("blocks", blocks.cast("long")).withColumn("block", own)
             .withColumn("pair", F.explode(pairs)))
    return (dealt.select("*", "pair.low", "pair.high").drop("pair", "blocks")
            .withColumn("bin", F.pmod(F.xxhash64(group, "low", "high"), F.lit(bins))))


class Forest:
    """Union-find over the positions 0..n-1; the smaller root wins."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
