"""Samples a corpus to target token shares of its sources, languages and topics.

Token weights are raked: iterative proportional fitting scales them to one
marginal after the other until all hold. Each document is then kept with its
cell's calibrated probability, decided by a hash of its id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.llm.columns import add_columns
from clipstat.llm.storage import Workspace
from clipstat.llm.words import slices, word_hashes
from clipstat.sources.tables import read_table

#: Stands for nulls and for all values without a target of their own.
OTHER = "(other)"
TOPICS, FEATURES = 8, 256
#: Profiles are whole multiples of 1 / UNIT: their sums are exact, in whatever order tasks add them.
UNIT = 4_096


def _word_profile(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashed word counts, damped and scaled to length ``UNIT``, and its number of words."""
    hashes, first = word_hashes(texts)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(texts)), counts)
    cell = row * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64)
    profile = np.sqrt(np.bincount(cell, minlength=len(texts) * FEATURES).reshape(-1, FEATURES))
    return np.rint(UNIT * profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)), counts


def word_profiles(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(profile): the word profile of each text that has words, as 16-bit numbers."""
    def profiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                profile, counts = _word_profile(texts[part])
                yield pd.DataFrame({"profile": [p.tobytes() for p in profile[counts > 0].astype(np.int16)]})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(profiles, "profile binary")


def _total(profiles: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over all profiles; every task sends one partial sum."""
    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(np.frombuffer(b"".join(batch["profile"]), np.int16).reshape(-1, FEATURES).astype(float))
        yield pd.DataFrame({"total": [total.tobytes()]})

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            for t in batch["total"]:
                total += np.frombuffer(t).reshape(shape)
        yield pd.DataFrame({"total": [total.tobytes()]})

    sums = profiles.mapInPandas(add, "total binary").repartition(1).mapInPandas(merge, "total binary").collect()
    return sum((np.frombuffer(r["total"]).reshape(shape) for r in sums), np.zeros(shape))


def learn_topics(profiles: DataFrame, topics: int = TOPICS, steps: int = 15) -> np.ndarray:
    """Directions of ``topics`` clusters of all word profiles (spherical k-means).

    The first centres lie on both sides of the mean, along the directions in which profiles differ most.
    """
    moments = _total(profiles, lambda p: np.vstack([p.sum(axis=0), p.T @ p, np.full(FEATURES, len(p))]),
                     (FEATURES + 2, FEATURES))
    count = max(1.0, moments[-1, 0])
    mean = moments[0] / count
    spread, along = np.linalg.eigh(moments[1:-1] / count - np.outer(mean, mean))
    along = along * np.sign(along[np.abs(along).argmax(axis=0), np.arange(FEATURES)])
    centres = np.stack([mean + (-1) ** k * np.sqrt(max(0.0, spread[-1 - k // 2])) * along[:, -1 - k // 2]
                        for k in range(topics)])
    for _ in range(steps):
        before = centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)

        def sums(p: np.ndarray) -> np.ndarray:
            return np.eye(topics)[(p @ before.T).argmax(axis=1)].T @ p

        found = _total(profiles, sums, (topics, FEATURES))
        centres = np.where(found.any(axis=1, keepdims=True), found, before)
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _draw(id_col: str, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / F.lit(float(1 << 53))


def label_topics(docs: DataFrame, centres: np.ndarray, text_col: str = "text") -> DataFrame:
    """Adds ``topic`` (topic-0, ...) and ``n_tokens``, a text's number of words, replacing columns of these names.

    A text without words belongs to topic-0 and has no tokens.
    """
    def label(texts: Sequence[str | None]) -> Sequence[Sequence]:
        profile, counts = _word_profile(texts)
        return [f"topic-{k}" for k in (profile @ centres.T).argmax(axis=1)], counts

    return add_columns(docs, [text_col], {"topic": T.StringType(), "n_tokens": T.LongType()}, label)


def _amounts(cells: DataFrame, column: str, target: DataFrame, keep: float, work: Workspace) -> DataFrame:
    """(``column``, wanted): the tokens to keep of each value, in proportion to its share in ``target``.

    A value that holds less is kept whole, and the others share out the rest.
    """
    sums = work.table(f"held-{column}", cells.groupBy(column).agg(F.sum("tokens").alias("held"))
                      .join(target.select(F.col("value").alias(column), "share"), column))
    scale = 0.0
    while True:
        whole = F.col("held") <= F.lit(scale) * F.col("share")
        held, open_ = sums.agg(F.sum(F.when(whole, F.col("held"))), F.sum(F.when(~whole, F.col("share")))).first()
        larger = (keep - (held or 0)) / open_ if open_ else scale
        if larger <= scale * (1 + 1e-12):
            return sums.select(column, F.least(F.col("held").cast("double"), F.lit(scale) * F.col("share")).alias("wanted"))
        scale = larger


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float, work: Workspace, steps: int = 40,
         tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with the probability of keeping their tokens so that every marginal meets its target.

    ``cells`` has one row for each combination of values, with its ``tokens``;
    ``targets`` holds, for each column, a table (value, share) with shares
    above 0, and ``keep`` is the number of tokens wanted. Cells with a value
    that has no target are left out. Each step scales the probabilities to one
    marginal after the other. It ends when a step moves no more than
    ``tolerance`` of the tokens wanted, or after ``steps``. If targets
    contradict each other, the last marginals are met best.
    """
    kept, whole = F.col("tokens") * F.col("weight"), F.col("weight") >= 1
    current = cells
    for column, target in targets.items():
        wanted = _amounts(cells, column, target, keep, work)
        current = current.join(wanted.withColumnRenamed("wanted", f"wanted {column}"), column)
    current = work.table("weights-0", current.withColumn("weight", F.lit(1.0)).withColumn("before", F.lit(1.0)))
    for step in range(1, steps + 1):
        scaled = current.withColumn("before", F.col("weight"))
        for column in targets:
            # Cells kept whole can't grow, so the others make up for what is lacking.
            sums = scaled.groupBy(column).agg(
                F.max(f"wanted {column}").alias("wanted"), F.sum(kept).alias("kept"),
                F.sum(F.when(whole, kept).otherwise(0.0)).alias("whole"))
            factor = (F.when(F.col("wanted") < F.col("kept"), F.col("wanted") / F.col("kept"))
                      .when(F.col("kept") > F.col("whole"),
                            (F.col("wanted") - F.col("whole")) / (F.col("kept") - F.col("whole"))).otherwise(1.0))
            scaled = (scaled.join(sums.select(column, factor.alias("factor")), column)
                      .withColumn("weight", F.least(F.col("weight") * F.col("factor"), F.lit(1.0))).drop("factor"))
        current = work.table(f"weights-{step}", scaled)
        work.drop(f"weights-{step - 1}")
        moved = current.agg(F.sum(F.col("tokens") * F.abs(F.col("weight") - F.col("before")))).first()[0]
        if (moved or 0) <= tolerance * keep:
            break
    return current.select(*cells.columns, F.round("weight", 9).alias("probability"))


def mix_to_targets(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | DataFrame], share: float,
                   id_col: str = "doc_id", tokens_col: str = "n_tokens", seed: int = 0) -> DataFrame:
    """A sample of ``docs`` with about ``share`` of its tokens, mixed to ``targets``; adds ``probability``.

    ``targets`` gives, for some columns, the wanted share of tokens of each
    value, as a mapping or as a table (value, share) of any size. Nulls and
    values without a target share that of ``OTHER``, or are left out if there
    is none. The same ids are kept on every run.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "raking")
    names = [f"_{i}" for i in range(len(targets))]
    values = [F.coalesce(F.col(c).cast("string"), F.lit(OTHER)).alias(n) for c, n in zip(targets, names)]
    tables = [(t if isinstance(t, DataFrame) else spark.createDataFrame(list(t.items()), "value string, share double"))
              .where("share > 0") for t in targets.values()]
    found = docs.select(*values, tokens_col).groupBy(*names).agg(F.coalesce(F.sum(tokens_col), F.lit(0)).alias("tokens"))
    # Each value acts under its own name if it has a target, else under OTHER.
    for name, table in zip(names, tables):
        found = (found.join(table.select(F.col("value").alias(name), F.col("value").alias(f"as{name}")), name, "left")
                 .withColumn(f"as{name}", F.coalesce(f"as{name}", F.lit(OTHER))))
    found = work.table("found", found)
    acting = [f"as{n}" for n in names]
    keep = share * float(found.agg(F.sum("tokens")).first()[0] or 0)
    cells = work.table("cells", found.groupBy(*acting).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, dict(zip(acting, tables)), keep, work)
    chances = work.table("chances", found.join(raked.drop("tokens"), acting).select(*names, "probability"))
    columns = [c for c in docs.columns if c != "probability"]
    return (docs.select(*columns, *values).join(chances, names).where(_draw(id_col, seed) < F.col("probability"))
            .select(*columns, "probability"))


def tempered(docs: DataFrame, column: str, power: float, tokens_col: str = "n_tokens") -> DataFrame:
    """(value, share): each value's tokens to ``power``; below 1, large values give way to small.

    Nulls count as ``OTHER``; values without tokens have no share.
    """
    value = F.coalesce(F.col(column).cast("string"), F.lit(OTHER)).alias("value")
    sums = docs.groupBy(value).agg(F.sum(tokens_col).alias("n")).where("n > 0")
    return sums.select("value", F.pow("n", F.lit(power)).alias("share"))


def mixture(docs: DataFrame, work: Workspace, power: float = 0.7, share: float = 0.6) -> DataFrame:
    """``docs`` mixed to tempered shares of source, language and topic; adds topic, n_tokens and probability."""
    labelled = work.table("labelled", label_topics(docs, learn_topics(work.table("profiles", word_profiles(docs)))))
    targets = {c: work.table(f"target-{c}", tempered(labelled, c, power)) for c in ("source", "lang", "topic")}
    return mix_to_targets(labelled, targets, share)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled documents with their source, language, topic, tokens and probability."""
    docs = read_table(spark, folder, "documents")
    return mixture(docs, Workspace(spark, "mixing")).select("doc_id", "source", "lang", "topic", "n_tokens",
                                                            "probability")
