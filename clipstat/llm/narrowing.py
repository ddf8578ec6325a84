"""Drops rows that a later join would drop anyway, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the largest filter: 2 million words of 64 bits, whatever the input.
MOST_BITS = 1 << 27


def narrow_to(rows: DataFrame, ids: DataFrame, column: str, count: int) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``ids``, a table of about ``count`` values.

    A Bloom filter with one hash: each id sets one of at least 32 times as
    many bits, up to a fixed size, and the filter is sent to every task. Some
    other rows stay, so an exact join must follow; none that it needs goes.
    """
    bits = min(MOST_BITS, max(1 << 16, 1 << (32 * count).bit_length()))
    slot = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bits))
    word, bit = F.shiftright(slot, 6).alias("_word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("_bit")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))
    table = ids.select(word, bit).groupBy("_word").agg(F.bit_or(one).alias("_bits"))
    return (rows.select("*", word, bit).join(F.broadcast(table), "_word")
            .where(F.getbit("_bits", "_bit") == 1).drop("_word", "_bit", "_bits"))
