"""Keyed tables updated from micro-batches: merge a batch into partitions, idempotently.

Tables are partitioned by year and, within a year, by a hash of the key, so a
late row rewrites its bucket and not its year. There is no transactional table
format here, so an upsert is written as "merge the touched partitions into a
staging copy, then replace them". Every merge is a min/max over a total order, so replaying a
micro-batch after a failure converges to the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.operators.ranking import keep_first, keep_last
from clipstat.sources.sinks import write_partitions
from clipstat.sources.tables import path_exists, remove_own_folder


#: Buckets of a year. A table keeps the number that it was started with.
BUCKETS = 8


def merge_by_year(spark: SparkSession, updates: DataFrame, table_root: str, staging_root: str, batch_id: int,
                  keys: Sequence[str], order: Sequence[str], payload: Sequence[str], keep: str = "first",
                  buckets: int = BUCKETS) -> list[int]:
    """Merges ``updates`` into the table at ``table_root``, partitioned by ``year`` and ``bucket``.

    For each key the row with the smallest (``keep='first'``) or largest
    (``keep='last'``) ``order`` tuple wins, whether it was already stored or
    arrives now. Only the buckets present in ``updates`` are read and
    rewritten; the merged buckets are first written to a staging folder named
    for the batch, so the table is never overwritten while it is being read.
    If a crash interrupts the replacement, the complete staging folder may hold
    the only copy of older rows: the replayed batch then finishes from it.
    Columns that stored files lack are null. Returns the years of ``updates``.
    """
    bucket = F.pmod(F.hash(*[c for c in keys if c != "year"]), F.lit(buckets)).alias("bucket")
    updates = updates.select("year", *[c for c in keys if c != "year"], *order, *payload).persist()
    staging = f"{staging_root}/batch={batch_id}"
    touched = updates.select("year", bucket).distinct().collect()  # at most ``buckets`` rows for each year
    if not touched:
        updates.unpersist()
        return []
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        rows = updates
        if path_exists(spark, table_root):
            # Only partition columns are compared, so the other buckets' files are not read.
            place = F.coalesce(F.col("year"), F.lit(0)) * buckets + F.col("bucket")
            current = (spark.read.schema(updates.withColumn("bucket", bucket).schema).parquet(table_root)
                       .where(place.isin([(r["year"] or 0) * buckets + r["bucket"] for r in touched])).select(*updates.columns))
            rows = current.unionByName(updates)
        pick = keep_first if keep == "first" else keep_last
        merged = pick(rows, list(keys), list(order), list(payload))
        merged.withColumn("bucket", bucket).write.mode("overwrite").parquet(staging)
    write_partitions(spark.read.parquet(staging), table_root, ["year", "bucket"])
    remove_own_folder(spark, staging)
    updates.unpersist()
    return sorted({r["year"] for r in touched} - {None})


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Appends a micro-batch as its own folder; replaying the batch rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
