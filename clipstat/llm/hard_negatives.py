"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Scores are inner products of integers, so they are exact. A threshold join
finds all vectors that score at least so much with an anchor. An inverted
index lists each dimension's vectors, but leaves out the last dimensions of a
vector once their norm is too small to reach the threshold alone. Partial
scores are summed dimension by dimension; pairs that can't reach the threshold
with the norms that remain are dropped. Thresholds start high and are lowered
until enough vectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.llm.storage import Workspace, tasks

#: Vectors and anchors that meet in one task.
BLOCK_VECTORS, BLOCK_ANCHORS = 32_768, 65_536
#: Partial scores held at a time.
SCORES = 4_000_000
#: Dimensions summed between two rounds of pruning.
STEP = 8
#: Thresholds for positives, as shares of the largest possible score, and for negatives, of the positive's score.
POSITIVE_SHARES, NEGATIVE_SHARES = (0.8, 0.5, 0.25, -np.inf), (0.95, 0.9, 0.8)


def _remaining_norms(rows: np.ndarray) -> np.ndarray:
    """The norm of what is left of each row from each dimension on; zero after the last."""
    squares = np.cumsum(rows[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.hstack((squares, np.zeros((len(rows), 1)))))


def threshold_join(anchors: np.ndarray, vectors: np.ndarray, least: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, vector, score): the positions of all pairs whose inner product is at least the anchor's ``least``.

    Both arrays hold whole numbers as doubles.
    """
    heavy = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
    anchors, vectors = anchors[:, heavy], vectors[:, heavy]
    anchor_rest, vector_rest = _remaining_norms(anchors), _remaining_norms(vectors)
    # What a part of a vector must have as its norm to reach some anchor's threshold alone; a margin covers rounding.
    reach = (least / np.maximum(anchor_rest[:, 0], 1e-9)).min(initial=np.inf) * (1 - 1e-9)
    listed = (vector_rest[:, :-1] >= reach).sum(axis=1)
    order = np.argsort(-listed, kind="stable")
    order = order if reach <= 0 else order[:np.count_nonzero(listed)]
    vectors, vector_rest, listed = vectors[order], vector_rest[order], listed[order]
    scores, width, summed = np.zeros((len(anchors), len(order))), vectors.shape[1], np.zeros(len(order), int)
    possible = np.ones(scores.shape, bool)
    for first in range(0, width, STEP):
        last, n = min(first + STEP, width), np.count_nonzero(listed > first)
        scores[:, :n] += anchors[:, first:last] @ vectors[:n, first:last].T
        summed[:n] = last
        bound = anchor_rest[:, summed] * vector_rest[np.arange(len(order)), summed] * (1 + 1e-9) + 1e-6
        possible = scores + bound >= least[:, None]
        if np.count_nonzero(possible) * 10 < possible.size:
            break  # so few pairs are left that each is finished on its own
    a, v = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", anchors[a[i:i + 20_000]], vectors[v[i:i + 20_000]])
                            for i in range(0, len(a), 20_000)] or [np.empty(0)])
    enough = exact >= least[a]
    return a[enough], order[v[enough]], exact[enough]


def _first(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The positions of each group's ``k`` highest scores, ties by smaller id."""
    order = np.lexsort((ids, -scores, group))
    return order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) < k]


def _positives(anchors: pd.DataFrame, a: np.ndarray, vectors: pd.DataFrame, v: np.ndarray, k: int) -> Iterator[tuple]:
    """(anchor, null, id, score): each anchor's ``k`` best vectors of its own label, itself excluded."""
    own, ids = anchors["id"].to_numpy(), vectors["id"].to_numpy()
    for label in np.intersect1d(anchors["label"], vectors["label"]):
        open_, rows = np.flatnonzero(anchors["label"] == label), np.flatnonzero(vectors["label"] == label)
        most = np.linalg.norm(v[rows], axis=1).max()
        for share in POSITIVE_SHARES:
            length = np.linalg.norm(a[open_], axis=1)
            i, j, score = threshold_join(a[open_], v[rows], share * np.maximum(length * most, 1))
            other = own[open_[i]] != ids[rows[j]]
            i, j, score = i[other], j[other], score[other]
            full = (np.bincount(i, minlength=len(open_)) >= k) | (share == POSITIVE_SHARES[-1])
            chosen = np.flatnonzero(full[i])
            for c in chosen[_first(i[chosen], score[chosen], ids[rows[j[chosen]]], k)]:
                yield own[open_[i[c]]], 0, ids[rows[j[c]]], score[c]
            open_ = open_[~full]
            if not len(open_):
                break


def _negatives(anchors: pd.DataFrame, a: np.ndarray, vectors: pd.DataFrame, v: np.ndarray, k: int) -> Iterator[tuple]:
    """(anchor, window, id, score): the ``k`` best vectors of other labels in each window, named by its upper end."""
    own, ids = anchors["id"].to_numpy(), vectors["id"].to_numpy()
    labels, others = anchors["label"].to_numpy(), vectors["label"].to_numpy()
    tops = np.full((len(a), anchors["windows"].map(len).max()), np.nan)
    for i, found in enumerate(anchors["windows"]):
        tops[i, :len(found)] = found
    open_ = np.arange(len(a))
    for share in NEGATIVE_SHARES:
        i, j, score = threshold_join(a[open_], v, share * np.nanmin(tops[open_], axis=1) - 1e-6)
        other = labels[open_[i]] != others[j]
        i, j, score = i[other], j[other], score[other]
        inside = [np.flatnonzero((score <= top) & (100 * score >= 80 * top)) for top in tops[open_[i]].T]
        full = np.all([(np.bincount(i[w], minlength=len(open_)) >= k) | np.isnan(top)
                       for w, top in zip(inside, tops[open_].T)], axis=0) | (share == NEGATIVE_SHARES[-1])
        for w, top in zip(inside, tops[open_].T):
            w = w[full[i[w]]]
            for c in w[_first(i[w], score[w], ids[j[w]], k)]:
                yield own[open_[i[c]]], top[i[c]], ids[j[c]], score[c]
        open_ = open_[~full]
        if not len(open_):
            break


def _meet(anchors: DataFrame, vectors: DataFrame, search, k: int, anchor_count: int, vector_count: int) -> DataFrame:
    """(anchor, window, id, score): what ``search`` finds for the anchors in each block of vectors."""
    spark = vectors.sparkSession
    blocks = max(tasks(spark), -(-vector_count // BLOCK_VECTORS))
    groups = max(1, -(-anchor_count // BLOCK_ANCHORS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sent = anchors.toDF(*anchors.columns).withColumn("group", part(groups)).withColumn("block", every(blocks))
    held = vectors.withColumn("block", part(blocks)).withColumn("group", every(groups))

    def block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, rows in right.groupby(right["vector"].map(len)):
            own = left[left["vector"].map(len) == width]
            v, size = np.stack(rows["vector"].to_numpy()).astype(float), max(1, SCORES // len(rows))
            for at in range(0, len(own), size):
                some = own.iloc[at:at + size]
                found += search(some, np.stack(some["vector"].to_numpy()).astype(float), rows, v, k)
        return pd.DataFrame(found, columns=["anchor", "window", "id", "score"]).astype("int64")

    return (sent.groupBy("block", "group").cogroup(held.groupBy("block", "group"))
            .applyInPandas(block, "anchor long, window long, id long, score long"))


def hard_negatives(vectors: DataFrame, anchor: Column, work: Workspace, positives: int = 5, negatives: int = 5,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
                   ) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``anchor`` holds. An anchor's positives are
    its ``positives`` best other rows of the same label. For each, up to
    ``negatives`` rows of other labels follow that score at most as much and
    at least 80 percent of it. The score is the inner product after every
    component has been multiplied by ``scale`` and rounded down; higher scores
    come first, ties by smaller id. Scores up to 2**53 are exact.

    Rows with a null label or vector or with a null or non-finite component
    take no part, and only vectors of equal length are compared. Ids are whole
    numbers, unique and not null. All rows meet the anchors in blocks.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = work.table("vectors", vectors.where(F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), whole.alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor")))
    anchors, rows = rows.where("anchor").select("id", "label", "vector"), rows.select("id", "label", "vector")
    counts = anchors.count(), rows.count()

    def best(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = work.table("positives", best(_meet(anchors, rows, _positives, positives, *counts), positives))
    windows = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("windows"))
    hard = best(_meet(anchors.join(windows, "id"), rows, _negatives, negatives, *counts), negatives)
    kind = vectors.schema[id_col].dataType
    return (near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("window")).join(hard, ["anchor", "window"])
            .select(F.col("anchor").cast(kind).alias("anchor_id"), F.col("positive").cast(kind).alias("positive_id"),
                    "rank", F.col("id").cast(kind).alias("negative_id"), F.col("window").alias("positive_score"),
                    F.col("score").alias("negative_score")))
