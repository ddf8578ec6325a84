"""Packs tokenised documents into fixed-length training sequences by sum-of-squares packing.

Each piece goes into the open sequence (or a new one) after which the sum,
over all residual gaps, of the squared number of open sequences with that gap
is smallest. That keeps gaps of many different sizes open, so later pieces
find one that fits exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm.storage import Workspace
from clipstat.llm.words import slices
from clipstat.sources.tables import read_table

SEQUENCE = 2048
#: Pieces packed together; each group leaves at most a few sequences partly filled.
GROUP = 50_000
#: Words whose ids a worker process remembers, from one task to the next.
REMEMBERED = 1_000_000


class WordTokens:
    """A tokenizer that encodes each distinct word once.

    For tokenizers that drop white space and never join characters across it:
    the ids of a text are then those of its words, one after the other.
    """

    mark = "\x01"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id = self._encode([self.mark])[-1]
        self.ids: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(e.ids, "<u4") for e in found])

    def _learn(self, new: list[str]) -> None:
        """Encodes many words in one text, each followed by a mark of its own id; words that hold the mark go alone."""
        plain = [w for w in new if self.mark not in w]
        if plain:
            ids = self._encode(["".join(f"{w} {self.mark} " for w in plain[i:i + 200])
                                for i in range(0, len(plain), 200)])
            ends = np.flatnonzero(ids == self.mark_id).tolist()
            self.ids.update((w, ids[a:b].tobytes()) for w, a, b in zip(plain, [0, *(e + 1 for e in ends)], ends))
        self.ids.update((w, self._encode([w]).tobytes()) for w in new if self.mark in w)

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.ids) > REMEMBERED:
            self.ids = {"": b""}
        self._learn(list(set().union(*words).difference(self.ids)))
        return (b"".join(map(self.ids.__getitem__, w)) for w in words)


@cache
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens and end mark, cut only if too long.

    A null text counts as empty: its one piece holds the end mark alone. The
    tokenizer file must be readable at ``tokenizer_path`` on every executor.
    """
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, end = word_tokens(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, texts = [], [t or "" for t in batch["text"]]
            for part in slices(texts, 1_000_000):
                for doc, ids in zip(batch["id"][part], encode(texts[part])):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at:at + 4 * capacity]
                        rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset of each piece, placed in the order given.

    With N(g) open sequences of gap g, moving one from gap g to g - length
    changes the sum of squares by 2 * (N(g - length) - N(g) + 1); a full
    sequence is not open and counts nothing. Ties go to the smallest gap.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        before, after = count[n:], count[:capacity + 1 - n]
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        change[0] = 1 - 2 * count[n] if count[n] else change[0]
        new = 2 * after[-1] + 1 if n < capacity else 0
        best = int(change.argmin())
        if change[best] <= new:
            gap = best + n
            at = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > n:
            open_at[gap - n].append(at)
            count[gap - n] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence exceeds ``capacity`` tokens.

    Full pieces are sequences of their own. The others are dealt at random
    into groups of about ``group`` pieces. Of each group, the pieces longer
    than a tenth of the capacity go first, in random order, on which this
    method leaves the least waste; the shorter ones then fill gaps, long to short.
    """
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, round(short.count() / group))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows["_rank"] = -rows["length"].where(rows["length"] <= capacity // 10, 2 * capacity)
        rows = rows.sort_values(["_rank", "_order", "doc_id", "piece"])
        sequence, rows["offset"] = sum_of_squares(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = sequence * groups + key[0]
        return rows[names]

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    packed = (short.withColumn("_order", F.xxhash64("doc_id", "piece"))
              .withColumn("_group", F.pmod("_order", F.lit(groups)))
              .groupBy("_group").applyInPandas(place, schema))
    whole = pieces.where(F.col("length") == capacity)
    return packed.unionByName(whole.withColumn("sequence_id", -1 - F.monotonically_increasing_id())
                              .withColumn("offset", F.lit(0).cast("long")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 2,048 tokens."""
    return pack_documents(spark, read_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The packed pieces of ``docs``; the tokenizer file defaults to the one in $TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(Workspace(spark, "packing").table("pieces", token_pieces(docs, path)))
