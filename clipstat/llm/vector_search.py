"""Finds the nearest vectors by cosine with randomly rotated one-bit codes.

Each vector is scaled to length 1, rotated at random and reduced to the signs
of its components, one bit each, with one correction scalar. An inner product
estimated from the bits has a known error bound; a vector is compared exactly
only if its bound reaches the best ones found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipstat.llm.embedding_dedup import unit, usable_rows
from clipstat.llm.storage import Workspace, tasks
from clipstat.sources.tables import read_table

#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 2_048
#: Width of the error bound in standard deviations; an estimate falls outside with a chance of about 1 in 700.
ERROR_WIDTH = 3.0


def rotation(width: int, seed: int = 0) -> np.ndarray:
    """A random rotation of ``width`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng([seed, width]).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated rows, and each row's inner product with its own code."""
    rotated = units @ rotation(units.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(units.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, scalars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of unit queries (rows) with coded vectors (columns), and each vector's error bound."""
    width = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    rotated = (queries @ rotation(width)).astype(np.float32)
    spread = np.sqrt(np.maximum(0, 1 - scalars**2) / (scalars**2 * max(1, width - 1)))
    return rotated @ signs.T / (np.sqrt(width) * scalars), ERROR_WIDTH * spread


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, units: np.ndarray, codes: np.ndarray,
                 scalars: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, vector, cosine) of each query's ``k`` best in one block of vectors, ties to smaller ids."""
    close, error = estimate(queries, codes, scalars)
    close[query_ids[:, None] == ids] = -np.inf
    for q, row in enumerate(close):
        first = np.argpartition(-row, k)[:k] if len(row) > k else np.arange(len(row))
        first = first[row[first] > -np.inf]
        if not len(first):
            continue
        floor = (units[first] @ queries[q]).min() - 1e-9 if len(first) == k else -np.inf
        chosen = np.union1d(np.flatnonzero((row + error >= floor) & (row > -np.inf)), first)
        exact = np.einsum("ij,j->i", units[chosen], queries[q])
        for i in np.lexsort((ids[chosen], -exact))[:k]:
            yield int(query_ids[q]), int(ids[chosen[i]]), float(exact[i])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, work: Workspace, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries`` the ``k`` nearest of all ``vectors`` but itself.

    ``score`` is the cosine in double precision; equal scores are ranked by
    id. Vectors that are null, empty or zero or hold null or non-finite
    components take no part, and only vectors of equal length are compared.
    Queries meet all vectors in blocks, and each block passes on its ``k``
    best for a query.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType

    def code(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[usable_rows(batch["vector"])]
            for width, part in batch.groupby(batch["vector"].map(len)):
                units = unit(np.stack(part["vector"].to_numpy()))
                bits, scalars = encode(units)
                yield part.assign(vector=list(units), width=width, code=[b.tobytes() for b in bits], scalar=scalars)

    def coded(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>")
                         .alias("vector")).mapInPandas(code, "id long, vector array<double>, width int, "
                                                             "code binary, scalar double")

    index, asked = work.table("index", coded(vectors)), work.table("queries", coded(queries))
    blocks = max(tasks(spark), -(-index.count() // BLOCK_VECTORS))
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))
    sent = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, rows in right.groupby("width"):
            own = left[left["width"] == width]
            if len(own):
                codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
                found += search_block(own["id"].to_numpy(), np.stack(own["vector"].to_numpy()), rows["id"].to_numpy(),
                                      np.stack(rows["vector"].to_numpy()), codes, rows["scalar"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype(
            {"query_id": "int64", "id": "int64", "score": "float64"})

    keys = ["block", "group", "width"]
    best = sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query_id").cast(kind).alias("query_id"), "rank", F.col("id").cast(kind).alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest of all embeddings for every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), Workspace(spark, "vector-search"))
