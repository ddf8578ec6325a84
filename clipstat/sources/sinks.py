"""Writers of the lake's layers. Every write replaces what it owns and nothing else."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from clipstat.sources.tables import path_exists


def write_by_year(df: DataFrame, root: str, fmt: str = "parquet", compression: str = "snappy") -> list[int]:
    """Writes ``df`` partitioned by ``year``, replacing only the years it contains; returns these years.

    Dynamic partition overwrite: years absent from ``df`` keep their files,
    an empty ``df`` replaces nothing, and rerunning the same write converges
    to the same content (a task retried after an executor loss rewrites its
    own files). Rows are rebalanced by year before writing: small years share
    a task and large ones are split, so the number of files follows the data.
    """
    return sorted(r["year"] for r in write_partitions(df, root, ["year"], fmt, compression))


def replace_years(df: DataFrame, root: str, years: Iterable[int]) -> None:
    """Replaces the partitions of ``years`` with their rows in ``df``; a year without rows is emptied."""
    for year in set(years) - set(write_by_year(df.where(F.col("year").isin(list(years))), root)):
        if path_exists(df.sparkSession, f"{root}/year={year}"):
            df.drop("year").limit(0).write.mode("overwrite").parquet(f"{root}/year={year}")


def write_partitions(df: DataFrame, root: str, keys: Sequence[str], fmt: str = "parquet",
                     compression: str = "snappy") -> list[Row]:
    """Like ``write_by_year`` for any partition columns; returns the partitions written, taken from the write itself."""
    seen = Observation()
    # Rows are observed behind the shuffle: Spark drops what comes before one that turns out empty.
    (df.hint("rebalance", *keys).sortWithinPartitions(*keys)
     .observe(seen, F.collect_set(F.struct(*keys)).alias("partitions")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy(*keys)
     .format(fmt)
     .save(root))
    return seen.get.get("partitions") or []


def write_report(df: DataFrame, path: str, order: Sequence[Column | str] | None = None) -> None:
    """Writes a small report as one unpartitioned Parquet file, replacing the folder.

    Reports hold one row per year, per (year, genre) or a top-N per year, so
    a single task writes them at any input size.
    """
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Writes a table (quarantine lists, manifests, intermediate facts), replacing the folder."""
    df.write.mode("overwrite").parquet(path)
