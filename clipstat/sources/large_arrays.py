"""Reads JSON array files that are larger than a task's memory, from pieces of their text.

Cuts between pieces fall anywhere, so a piece alone doesn't tell whether it
starts inside a string, or how deeply nested. Each piece is therefore
summarised for every possible start. Following these small summaries through a
file places its pieces, after which all pieces are split into items in
parallel. Only items that a cut divides are put together from several pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.sources.bronze import BOM, is_json, parse_item

#: Where a piece can start: outside strings, in a string, or in a string behind a backslash.
OUTSIDE, QUOTED, ESCAPED = 0, 1, 2
#: The position under which a file's text outside its items is listed.
SHELL = -1
#: An array without its items, and what a lone object counts as.
ARRAY, OBJECT = "[]", "{}"
BLANK = b" \t\r\n"
_escape = re.compile(rb"\\.", re.S)
_steps = np.zeros(256, np.int8)
_steps[list(b"[{")], _steps[list(b"]}")] = 1, -1


def scan(data: bytes, start: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(steps, commas, end): the change of depth at each byte, which bytes are commas, and where the text ends.

    Brackets and commas in strings don't count.
    """
    text = _escape.sub(b"__", b"_" + data[1:] if start == ESCAPED else data)
    codes = np.frombuffer(text, np.uint8)
    quoted = (np.cumsum(codes == ord('"'), dtype=np.uint8) + (start != OUTSIDE)) % 2 == 1
    end = start if not len(codes) else OUTSIDE if not quoted[-1] else ESCAPED if text.endswith(b"\\") else QUOTED
    return np.where(quoted, 0, _steps[codes]), (codes == ord(",")) & ~quoted, end


def summary(data: bytes, start: int) -> dict:
    """What a piece does to its file if it starts so; commas are counted by depth, relative to the start."""
    steps, commas, end = scan(data, start)
    brackets, depth = np.flatnonzero(steps), np.cumsum(steps, dtype=np.int32)
    levels, counts = np.unique(depth[commas], return_counts=True)
    return {"end": end, "step": int(depth[-1]) if len(depth) else 0, "first": chr(data[brackets[0]]) if len(brackets) else "",
            "levels": levels.tolist(), "commas": counts.tolist()}


def _summaries(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        starts = [[summary(text.encode(), start) for start in (OUTSIDE, QUOTED, ESCAPED)] for text in batch.pop("text")]
        yield batch.assign(starts=starts)


def _places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follows the summaries of each file's pieces, which arrive in order."""
    path = None
    for batch in batches:
        rows = []
        for p in batch.itertuples():
            if p.path != path:
                path, order, start, depth, item, kind = p.path, 0, OUTSIDE, 0, 0, ""
            rows.append((p.piece_id, order, start, depth, item, kind))
            s = p.starts[start]
            kind = kind or s["first"]
            item += sum(n for level, n in zip(s["levels"], s["commas"]) if depth + level == 1)
            order, start, depth = order + 1, s["end"], depth + s["step"]
        yield pd.DataFrame(rows, columns=["piece_id", "order", "start", "depth", "item", "kind"])


def split_piece(text: str, order: int, start: int, depth: int, item: int, kind: str) -> Iterator[tuple[int, str, bool]]:
    """(pos, text, whole): the items, or parts of items, in a piece, and the brackets and other text around them."""
    data = text.encode()
    if order == 0:
        data = data.removeprefix(BOM.encode())
    steps, commas, _ = scan(data, start)
    depths = depth + np.cumsum(steps, dtype=np.int32)
    first = np.flatnonzero(steps)[:1]
    if kind == "{" or not kind and len(first) and data[first[0]] == ord("{"):
        if not kind:
            yield SHELL, OBJECT, False
        yield 0, data.decode(), False
        return
    cuts = np.flatnonzero((commas & (depths == 1)) | ((steps == 1) & (depths == 1)) | ((steps == -1) & (depths == 0)))
    shell, at, inside, whole = [], 0, depth > 0, False
    for cut in [*cuts.tolist(), len(data)]:
        part = data[at:cut]
        if inside:
            yield item, part.decode(), whole and cut < len(data)
        else:
            shell.append(part.strip(BLANK)[:9])  # enough to tell that something is there
        if cut < len(data):
            inside, whole, at = depths[cut] > 0, True, cut + 1
            if data[cut] == ord(","):
                item += 1
            else:
                shell.append(data[cut:cut + 1])
    if any(shell):
        yield SHELL, b"".join(shell).decode("utf-8", "replace"), False


def _parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for p in batch.itertuples():
            rows = [(p.path, p.order, *part) for part in split_piece(p.text, p.order, p.start, p.depth, p.item, p.kind)]
            yield pd.DataFrame(rows, columns=["path", "order", "pos", "text", "whole"])


def piece_items(pieces: DataFrame) -> DataFrame:
    """(path, pos, text): the text of each item of the files whose text is in ``pieces`` (piece_id, path, piece_no, text).

    A file's text is that of its pieces in the order of (piece_no, piece_id).
    At position ``SHELL`` stands what is left without the items: ``ARRAY`` or
    ``OBJECT`` if the file is whole.
    """
    pieces = pieces.where("text <> ''")  # the first piece left may start with a byte-order mark
    summaries = pieces.select("path", "piece_no", "piece_id", "text").mapInPandas(
        _summaries, "path string, piece_no int, piece_id long, starts array<struct<end int, step long, first string, "
                    "levels array<long>, commas array<long>>>")
    # One small row for each piece: a file's rows pass through one task, which holds a batch of them at a time.
    places = (summaries.repartition("path").sortWithinPartitions("path", "piece_no", "piece_id")
              .mapInPandas(_places, "piece_id long, order long, start int, depth long, item long, kind string"))
    parts = pieces.select("piece_id", "path", "text").join(places, "piece_id").mapInPandas(
        _parts, "path string, order long, pos long, text string, whole boolean")
    divided = (parts.where("NOT whole").groupBy("path", "pos")
               .agg(F.array_sort(F.collect_list(F.struct("order", "text"))).alias("parts"))
               .select("path", "pos", F.array_join("parts.text", "").alias("text")))
    return parts.where("whole").select("path", "pos", "text").unionByName(divided)


def parse_piece_items(items: DataFrame) -> DataFrame:
    """``piece_items`` with each item parsed, and ``state``: 'item', 'blank', 'invalid', or the shell's text."""
    blank = ~F.col("text").rlike(r"[^ \t\r\n]")
    item = F.when((F.col("pos") != SHELL) & is_json(F.col("text")), parse_item(F.col("text")))
    return (items.withColumn("item", item)
            .withColumn("state", F.when(F.col("pos") == SHELL, F.col("text")).when(F.col("item").isNotNull(), "item")
                        .when(blank, "blank").otherwise("invalid"))
            .select("path", "pos", "state", "item.id", "item.snippet", "item.statistics"))


def large_file_problems(pieces: DataFrame, parsed: DataFrame) -> DataFrame:
    """(path, problem): 'empty', 'invalid_json' or 'no_items' for each file that gives no items; null for the others."""
    n = lambda state: F.count_if(F.col("state") == state)
    found = parsed.groupBy("path").agg(
        F.max(F.when(F.col("pos") == SHELL, F.col("state"))).alias("shell"), n("item").alias("items"),
        n("blank").alias("blanks"), F.count_if((F.col("pos") != SHELL) & (F.col("state") == "invalid")).alias("invalid"))
    sizes = pieces.groupBy("path").agg(F.sum(F.length(F.regexp_replace("text", f"^{BOM}", ""))).alias("size"))
    whole = F.coalesce(F.col("shell").isin(ARRAY, OBJECT), F.lit(False)) & (F.col("invalid") == 0)
    return sizes.join(found, "path", "left").select(
        "path", F.when(F.col("size") == 0, "empty").when(whole & (F.col("items") == 0) & (F.col("blanks") == 1), "no_items")
        .when(~whole | (F.col("blanks") > 0), "invalid_json").alias("problem"))
