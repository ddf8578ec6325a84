"""Finds near-duplicate documents: a Jaccard join of word-shingle sets by parity sketches.

A set is hashed into a bit sketch by flipping one bit for each shingle, so two
sketches differ in at most as many bits as the sets differ in shingles. The
sketch is cut into chunks. Sets that are similar enough differ in so few
shingles that some chunk stays equal, so an equi-join on chunks, for sets of
one size band at a time, finds them; sketches and then the sets themselves
decide. Small sets have too few shingles for several chunks and join on
combinations of their smallest shingles instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm.blocks import Forest, pair_blocks
from clipstat.llm.components import connected_components
from clipstat.llm.narrowing import narrow_to
from clipstat.llm.storage import Workspace, tasks
from clipstat.llm.words import mix, shingle_sets, slices
from clipstat.sources.tables import read_table

#: Sizes grow by this factor from one band to the next.
BAND = 1.2
#: Chunks that stay equal, on average, between two sets that are just similar enough.
EQUAL_CHUNKS = 10
#: Shingles of a chunk on average, at least: with fewer, unrelated sets often agree in a chunk.
CHUNK_SHINGLES = 7
#: Chunks with fewer bits set are no evidence and are left out.
LEAST_BITS = 3
#: One in so many chunk keys is joined before the others.
FIRST = 4
#: Shingles that a task holds from one block of documents, about.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCS = 4_096


def most_different(total: int, percent: int) -> int:
    """The largest symmetric difference of two sets with ``total`` elements together and enough similarity.

    From intersection / union >= p follows difference <= (1 - p) / (1 + p) * total.
    """
    return total * (100 - percent) // (100 + percent)


@cache
def band_start(band: int) -> int:
    return 1 if band == 0 else max(band_start(band - 1) + 1, int(band_start(band - 1) * BAND))


def bands(size: int, percent: int) -> Iterator[int]:
    """The bands in which a set of ``size`` can meet one that is as large or larger: its own and those above."""
    band = max(0, int(math.log(size) / math.log(BAND)) - 12)
    while band_start(band + 1) <= size:
        band += 1
    while band_start(band) * percent <= size * 100:
        yield band
        band += 1


@cache
def chunking(band: int, percent: int) -> tuple[int, int]:
    """(chunks, repeats): into how many chunks, and how many times anew, the sets of a band are cut.

    With more chunks than differing shingles one always stays equal. Fewer
    are enough for large sets: d differences spare each of c chunks with
    probability exp(-d / c). Where that leaves too few equal chunks, or so
    many chunks would be too small to tell sets apart, the sets are cut again
    with other hashes.
    """
    different = most_different(2 * (band_start(band + 1) - 1), percent)
    if different == 0:
        return 0, 0  # only equal sets are similar enough, and those are merged before
    spared = lambda c: c * math.exp(-different / c)
    most = max(1, band_start(band) * percent // 100 // CHUNK_SHINGLES)
    chunks = min(different + 1, most)
    while chunks > 1 and spared(chunks - 1) >= EQUAL_CHUNKS:
        chunks -= 1
    wanted = EQUAL_CHUNKS if percent >= 90 or chunks < 20 else EQUAL_CHUNKS / 2
    return chunks, max(1, math.ceil(wanted / spared(chunks) - 0.5))


@cache
def choices(size: int, band: int, percent: int) -> np.ndarray:
    """Which of its smallest shingles a set of ``size`` combines to keys in a band of small sets; one row for each key.

    Similar sets share at least ``shared`` shingles. The ``n`` smallest of these are among the ``n`` + ``size`` -
    ``shared`` smallest of either set, so one combination of ``n`` is always equal.
    """
    start = band_start(band)
    n = min(CHUNK_SHINGLES, -(-start * percent // 100))
    shared = -(-size * percent // 100) if size >= start else -(-(size + start) * percent // (100 + percent))
    return np.array(list(combinations(range(n + size - shared), n)))


def sketch(shingles: np.ndarray, words: int, seed: int) -> np.ndarray:
    """``words`` 64-bit words in which each shingle flips one bit; each word is one chunk."""
    h = mix(shingles + np.uint64(seed))
    at = (h % np.uint64(64 * words)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=64 * words).astype(np.uint8) & 1).view(np.uint64)


def chunk_sums(shingles: np.ndarray, words: int, seed: int) -> np.ndarray:
    """For each word of the ``sketch``, the sum of 32 further hash bits of the shingles that fall into it.

    Unrelated sets may set the same few bits of a word by chance; the same sum as well is next to impossible.
    """
    h = mix(shingles + np.uint64(seed))
    at = (h % np.uint64(64 * words)).astype(np.int64) // 64
    return np.bincount(at, weights=(h >> np.uint64(32)).astype(float), minlength=words).astype(np.uint64)


def chunk_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """What a set joins on: a hash of each band, repeat and chunk with the chunk's bits, or of each combination."""
    keys = [np.empty(0, np.uint64)]
    for band in bands(len(shingles), percent) if len(shingles) else ():
        chunks, repeats = chunking(band, percent)
        if chunks == 1:  # one differing shingle would already change the only chunk
            chosen = shingles[choices(len(shingles), band, percent)].sum(axis=1, dtype=np.uint64)
            keys.append(mix(chosen ^ mix(np.full(1, band << 38, np.uint64))))
            continue
        for r in range(repeats):
            bits = sketch(shingles, chunks, r + 1)
            place = np.arange(chunks, dtype=np.uint64) + np.uint64((band * 64 + r) << 32)
            sums = chunk_sums(shingles, chunks, r + 1)
            keys.append(mix(bits ^ mix(place ^ mix(sums)))[np.bitwise_count(bits) >= LEAST_BITS])
    return np.concatenate(keys)


def shingle_signatures(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, n, set1, set2, first, rest): the number of shingles, a 128-bit hash of their set, and the chunk keys.

    ``first`` holds about one in ``FIRST`` keys, ``rest`` the others; equal keys are in the same part everywhere.
    """
    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc"]
            for part in slices(texts):
                rows = []
                for s in shingle_sets(texts[part], size):
                    keys = chunk_keys(s, percent)
                    early = keys % np.uint64(FIRST) == 0
                    rows.append((len(s), s.sum(dtype=np.uint64).astype(np.int64),
                                 mix(s ^ np.uint64(7)).sum(dtype=np.uint64).astype(np.int64),
                                 keys[early].view(np.int64), keys[~early].view(np.int64)))
                yield pd.DataFrame(rows, columns=["n", "set1", "set2", "first", "rest"]).assign(
                    doc=ids[part].to_numpy())

    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInPandas(
        sign, "n long, set1 long, set2 long, first array<long>, rest array<long>, doc long")


def hub_links(keyed: DataFrame) -> DataFrame:
    """(a, b): each document of ``keyed`` (doc, key) with the smallest one that shares a key with it."""
    hubs = keyed.groupBy("key").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last")
    return (keyed.join(hubs.select("key", "hub"), "key").where("doc <> hub")
            .select(F.col("doc").alias("a"), F.col("hub").alias("b")))


def chunk_links(signed: DataFrame, leaders: DataFrame, work: Workspace) -> DataFrame:
    """(a, b): links that connect all ``leaders`` which share chunk keys, directly or not.

    Members of a large group share most of their chunks. The first keys link
    nearly all of them to a few documents, which then stand for them: the
    other keys only add links between documents not yet linked to the same one.
    """
    early = work.table("met-early", hub_links(signed.select("doc", "first").join(leaders, "doc", "left_semi")
                                              .select("doc", F.explode("first").alias("key"))).distinct())
    named = leaders.join(early.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("hub")), "doc", "left")
    late = hub_links(signed.select("doc", "rest").join(named, "doc")
                     .select(F.coalesce("hub", "doc").alias("doc"), F.explode("rest").alias("key")))
    return early.unionByName(late)


def similar_pairs(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between the sets' positions that connect all that similarity connects.

    Compares every two sets, of one block or, if there are two, of different
    blocks. Sizes and sketches rule out most; two sets that are connected
    already are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    words = 1 << max(0, int(sizes.max()) // 16).bit_length()
    sketches = np.stack([sketch(s, words, 0) for s in sets])
    forest, both = Forest(len(sets)), len(set(blocks.tolist())) > 1
    order = np.argsort(sizes, kind="stable")
    sizes, sketches, blocks = sizes[order], sketches[order], blocks[order]
    for i in range(1, len(order)):
        least = int(np.searchsorted(sizes, -(-sizes[i] * percent // 100)))
        near = np.bitwise_count(sketches[least:i] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        allowed = (sizes[least:i] + sizes[i]) * (100 - percent) // (100 + percent)
        fits = (near <= allowed) & ((blocks[least:i] != blocks[i]) if both else True)
        for j in least + np.flatnonzero(fits):
            if forest.find(i) != forest.find(int(j)):
                shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    forest.join(i, int(j))
                    yield int(order[i]), int(order[j])


def near_duplicates(docs: DataFrame, work: Workspace, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``.

    Two documents link when their sets of shingles of ``size`` words have a
    Jaccard similarity of at least ``percent`` / 100; a component is what
    links connect, named by its smallest id. Texts of fewer words count as
    one shingle; texts without words, and nulls, link with nothing. Ids are
    whole numbers, unique and not null.

    From ``percent`` 90 on, links are missed with a probability below 1 in
    10,000 when the similarity just reaches the threshold, and practically
    never above; at 80 with one below 1 in 100 at the threshold.
    """
    spark = docs.sparkSession
    signed = work.table("signatures", shingle_signatures(docs, size, percent, id_col, text_col))
    # Documents with equal sets act as one, the smallest id; copies of one text are never compared.
    sets = work.table("sets", signed.where("n > 0").groupBy("set1", "set2").agg(F.min("doc").alias("leader"),
                                                                               F.min("n").alias("n")))
    met = chunk_links(signed, sets.select(F.col("leader").alias("doc")), work)
    # What shares chunks, directly or not, is compared within its cluster.
    clusters = connected_components(met, work, "met").select(F.col("node").alias("leader"),
                                                             F.col("component").alias("cluster"))
    members = work.table("members", clusters.join(sets.select("leader", "n"), "leader"))
    weight = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)).alias("blocks"))
    count, total = members.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Most documents resemble no other: their texts stay where they are.
    texts = narrow_to(docs.select(F.col(id_col).cast("long").alias("leader"), F.col(text_col).alias("text")),
                      members, "leader", count).join(members.join(weight, "cluster"), "leader")
    bins = max(4 * tasks(spark), total // BLOCK_SHINGLES)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, pair in rows.groupby(["cluster", "low", "high"]):
            ids, texts = pair["leader"].to_numpy(), pair["text"].tolist()
            sets = [s for part in slices(texts) for s in shingle_sets(texts[part], size)]
            found += [(ids[i], ids[j]) for i, j in similar_pairs(sets, pair["block"].to_numpy(), percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = (pair_blocks(texts, "cluster", "leader", F.col("blocks"), bins)
             .select("bin", "cluster", "low", "high", "block", "leader", "text")
             .groupBy("bin").applyInPandas(link, "a long, b long"))
    linked = connected_components(links, work, "linked").select(F.col("node").alias("leader"), "component")
    named = sets.join(linked, "leader", "left").select("set1", "set2", F.coalesce("component", "leader")
                                                       .alias("component"))
    return (signed.select("doc", "n", "set1", "set2").join(named, ["set1", "set2"], "left")
            .select(F.col("doc").cast(docs.schema[id_col].dataType).alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: three-word shingles, similarity of 0.9 or more."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs, Workspace(spark, "shingle-join"), size=3, percent=90)
