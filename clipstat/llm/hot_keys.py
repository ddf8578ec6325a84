"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many of all rows is hot; there are fewer hot keys than this.
HOT = 1_000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row for each key and, in ``count``, how many rows have the key.

    Hot keys are so few that their entries go to every task; their rows stay
    where they are. Only the others are shuffled. The count is dropped.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    hot = F.broadcast(lookup.where(F.col(count) * HOT > total).drop(count))
    rare = lookup.where(F.col(count) * HOT <= total).drop(count)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rare, key))
