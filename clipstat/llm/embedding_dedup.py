"""Finds near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random Gaussian directions and the
projections cut into steps (p-stable hashing, p = 2); several steps together
name a bucket. Vectors that share a bucket in one of many tables are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm.blocks import Forest, pair_blocks
from clipstat.llm.components import connected_components
from clipstat.llm.storage import Workspace, tasks
from clipstat.sources.tables import read_table

#: With these, vectors of cosine 0.93 share a bucket with probability 0.99, of 0.95 with 0.9996;
#: unrelated ones share one of the 64 with about 1 in 1,600.
TABLES, PROJECTIONS, STEP = 64, 16, 2.0
BLOCK_VECTORS = 1_024
BIN_VECTORS = 8_192


def usable_rows(vectors: Iterable) -> np.ndarray:
    """Which vectors can have a cosine: not null, not empty or zero, all components finite numbers."""
    return np.array([v is not None and len(v) > 0 and bool(np.isfinite(a := np.asarray(v, float)).all())
                     and bool(a.any()) for v in vectors], bool)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; scaling by the largest component first avoids overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def bucket_hashes(units: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit bucket for each row and table."""
    random = np.random.default_rng([seed, units.shape[1]])
    directions = random.normal(size=(units.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, STEP, TABLES * PROJECTIONS)
    steps = np.floor((units @ directions + shifts) / STEP).astype(np.int64).view(np.uint64)
    odd = random.integers(0, 2**63, TABLES * PROJECTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return (steps * odd).reshape(len(units), TABLES, PROJECTIONS).sum(axis=2, dtype=np.uint64).view(np.int64)


def near_vectors(vectors: DataFrame, work: Workspace, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id) for each row of ``vectors``.

    Rows link when their labels are equal and not null and the cosine, in
    double precision, is at least ``cosine``. Vectors that are null, empty or
    zero or hold null or non-finite components link with nothing, as do
    vectors of different lengths. Ids are whole numbers, unique and not null.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))

    def hash_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[usable_rows(batch["vector"])]
            for _, part in batch.groupby(batch["vector"].map(len)):
                units = unit(np.stack(part["vector"].to_numpy()))
                yield part.assign(vector=list(units), hashes=list(bucket_hashes(units)))

    hashed = work.table("hashed", rows.where("label is not null").mapInPandas(
        hash_rows, rows.withColumn("hashes", F.array(F.lit(0).cast("long"))).schema))
    # First only ids and buckets move; vectors follow where a bucket holds more than one.
    keyed = hashed.select("id", F.posexplode("hashes").alias("table", "hash"), "label",
                          F.size("vector").alias("width")).select(
        "id", "table", F.xxhash64("table", "hash", "label", "width").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = work.table("met", keyed.join(shared, "bucket"))
    bins = max(4 * tasks(spark), met.count() // BIN_VECTORS)
    dealt = pair_blocks(met, "bucket", "id", F.ceil(F.col("n") / BLOCK_VECTORS), bins)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, pair in rows.groupby(["bucket", "low", "high"]):
            if len(pair) < 2:
                continue
            units, hashes = np.stack(pair["vector"].to_numpy()), np.stack(pair["hashes"].to_numpy())
            block, table, ids = pair["block"].to_numpy(), int(pair["table"].iloc[0]), pair["id"].to_numpy()
            a, b = np.nonzero(np.triu(units @ units.T >= cosine - 1e-9, 1))
            if block.min() != block.max():
                a, b = (x[block[a] != block[b]] for x in (a, b))
            # Near the threshold the product's rounding could decide; each pair counts in its first common table.
            for at in range(0, len(a), 100_000):
                i, j = a[at:at + 100_000], b[at:at + 100_000]
                linked = (np.einsum("ij,ij->i", units[i], units[j]) >= cosine) & ~(
                    hashes[i, :table] == hashes[j, :table]).any(axis=1)
                i, j = i[linked], j[linked]
                counts = np.bincount(np.concatenate((i, j)), minlength=len(ids))
                forest = Forest(len(ids))
                for x, y in zip(i.tolist(), j.tolist()):
                    forest.join(x, y)
                out += [(ids[k], counts[k], ids[forest.find(k)]) for k in np.flatnonzero(counts).tolist()]
        return pd.DataFrame(out, columns=["id", "links", "other"], dtype="int64")

    found = work.table("found", dealt.join(hashed.select("id", "vector", "hashes"), "id")
                       .select("bin", "bucket", "low", "high", "block", "table", "id", "vector", "hashes")
                       .groupBy("bin").applyInPandas(compare, "id long, links long, other long"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")), work, "linked")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    named = links.join(parts.select(F.col("node").alias("id"), "component"), "id")
    return (rows.select("id").join(named, "id", "left")
            .select(F.col("id").cast(vectors.schema[id_col].dataType).alias(id_col),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group of near duplicates; the group's smallest id is kept."""
    found = near_vectors(read_table(spark, folder, "embeddings"), Workspace(spark, "embedding-dedup"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
