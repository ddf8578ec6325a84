"""Ranking helpers shared by the top-N reports and the keep-first/keep-last dedups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order``; ties never add rows.

    ``row_number() <= n`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each task forwards at most ``n`` rows per group even when
    one group holds most of the data.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple.

    Written as ``min(struct(order..., payload...))`` so the shuffle carries
    partial winners: a key repeated millions of times is reduced map-side
    before it crosses the network. Null keys form one group.
    """
    winner = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("__w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"__w.{c}").alias(c) for c in order], *[F.col(f"__w.{c}").alias(c) for c in payload])


def keep_last_at_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       payload: Sequence[str], first_names: Sequence[str]) -> DataFrame:
    """One row per key: payload of the largest ``order`` tuple, position of the smallest.

    Both are partial aggregates, so hot keys are reduced before the shuffle.
    """
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("__last")
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("__first")
    return df.groupBy(*keys).agg(first, last).select(
        *keys,
        *[F.col(f"__first.{c}").alias(name) for c, name in zip(order, first_names)],
        *[F.col(f"__last.{c}").alias(c) for c in payload])


def report_order(measures: Sequence[str] = (), ties: Sequence[str] = ()) -> list[Column]:
    """The order of a report's rows: by year, then the largest measures first, then the ties ascending."""
    return [F.col("year").asc(), *[F.col(m).desc() for m in measures], *[F.col(t).asc_nulls_last() for t in ties]]


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple (a partial aggregate)."""
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("__w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"__w.{c}").alias(c) for c in order], *[F.col(f"__w.{c}").alias(c) for c in payload])
