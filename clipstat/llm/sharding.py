"""Deals rows into shards of near equal size, cutting an ordered list of atomic groups.

Rows with equal text form an atomic group and stay together. The smallest
capacity for which a greedy pass needs no more than the wanted number of
shards is found by binary search; the list is then cut below that capacity.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from clipstat.llm.storage import Workspace
from clipstat.sources.tables import read_table

#: Equal texts share a hash, and the hashes fall into so many ordered ranges: what the driver sees of any input.
RANGES = 1 << 16
#: A row's place in its shard is counted in so many independent parts of the shard.
PARTS = 128


def _filled(ends: Sequence[int], start: int, capacity: int) -> int:
    """The group after the last one that fits when a shard starts at group ``start``."""
    return bisect_right(ends, (ends[start - 1] if start else 0) + capacity)


def _shards_needed(ends: Sequence[int], start: int, capacity: int, most: int) -> int:
    """How many shards a greedy pass fills from group ``start`` on, or ``most`` + 1 if more than ``most``."""
    used = 0
    while start < len(ends) and used <= most:
        start, used = _filled(ends, start, capacity), used + 1
    return used


def minimax_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... start so that the largest of ``shards`` contiguous shards is as small as possible.

    Below that capacity each shard ends where it comes closest to an even
    share of what is left, unless the rest would then need too many shards.
    """
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, 0, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        before = ends[start - 1] if start else 0
        most = _filled(ends, start, low)
        share = before + (ends[-1] - before) / left if ends else 0
        cut = bisect_right(ends, share)
        if cut < most and ends[cut] - share < share - (ends[cut - 1] if cut else 0):
            cut += 1
        cut = min(max(cut, start), most)
        if _shards_needed(ends, cut, low, left - 1) > left - 1:
            cut = most
        cuts.append(cut)
        start = cut
    return cuts


def assign_shards(docs: DataFrame, work: Workspace, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as none
    and forms a group with the other null texts. ``slot`` numbers a shard's
    rows from 0 without gaps. Ids must not be null; rows that repeat one get
    different slots. With fewer groups than shards, some shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = work.table("digests", docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text_col), F.lit(RANGES)).cast("int").alias("range"),
        F.pmod(F.xxhash64(F.lit(0), id_col), F.lit(PARTS)).cast("int").alias("part")))
    # One number for each of a fixed count of ranges.
    totals = {r["range"]: r["size"] for r in digest.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    cuts = minimax_cuts([totals.get(k, 0) for k in range(RANGES)], shards)
    starts = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<int>")
    shard = F.size(F.filter(starts, lambda c: c <= F.col("range"))).cast("int")
    placed = digest.withColumn("shard", shard)
    # At most shards * PARTS rows, whatever the input.
    before = (placed.groupBy("shard", "part").count().withColumn("before", F.coalesce(
        F.sum("count").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("count"))
    row = F.row_number().over(Window.partitionBy("shard", "part").orderBy("_id")) - 1
    return (placed.withColumn("_row", row).join(F.broadcast(before), ["shard", "part"])
            .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("_row")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal size in bytes, equal texts together."""
    placed = assign_shards(read_table(spark, folder, "documents"), Workspace(spark, "sharding"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
