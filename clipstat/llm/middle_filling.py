"""Turns documents into examples that teach a model to fill in a missing middle.

A text is cut into prefix, middle and suffix, which follow in another order
behind marks. Cuts fall between units: code points, or the matches of a
pattern, such as words or lines. An indexable skip list over the units finds
the code point where a cut falls.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.llm.columns import add_columns
from clipstat.sources.tables import read_table

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class SkipList:
    """A text's units under express lanes.

    Each step of a lane carries how many units and how many code points it
    passes. As the list never changes, every ``FAN``-th node of a lane stands
    on the lane above it too.
    """

    FAN = 16

    def __init__(self, widths: np.ndarray):
        """``widths`` holds the number of code points of each unit."""
        self.lanes = [(np.ones(len(widths), np.uint8), widths)]
        while len(self.lanes[-1][0]) > self.FAN:
            first = np.arange(0, len(self.lanes[-1][0]), self.FAN)
            self.lanes.append(tuple(np.add.reduceat(w, first, dtype=np.int64) for w in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        at = units = chars = 0
        for lane_units, lane_chars in reversed(self.lanes):
            at *= self.FAN
            while at < len(lane_units) and units + int(lane_units[at]) <= rank:
                units, chars, at = units + int(lane_units[at]), chars + int(lane_chars[at]), at + 1
        return chars


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """The code points of each unit, from left to right; what the pattern doesn't match belongs to the unit before."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    return np.diff([0, *starts[1:], len(text)]) if starts else np.full(min(1, len(text)), len(text))


def draws(seed: int, key: int) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, unit: str | None = None, marks: Sequence[str] = MARKS, seed: int = 1,
                   plain: int = 10, suffix_first: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``example``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix,
    middle; ``suffix_first`` percent of the rearranged texts) or 'plain': the
    text as it is, for ``plain`` percent of the texts, for empty and null
    ones (example: empty) and for those that hold a mark. The two lengths are
    null for plain texts. ``unit`` is a pattern; without one a unit is a code
    point. Ids are whole numbers; the same id, text and seed always give the
    same example. ``restored`` turns an example back into its text.
    """
    if len(set(marks)) < 3 or any(m == "" or m[0] in m[1:] for m in marks):
        raise ValueError("marks must differ, and none may repeat its first character")
    before_prefix, before_suffix, before_middle = marks
    pattern = re.compile(unit) if unit else None

    def rearrange(text: str, key: int) -> tuple:
        a, b, arranged, order = draws(seed, key)
        widths = unit_widths(text, pattern)
        n = len(widths)
        if not text or arranged % 100 >= 100 - plain or any(m in text for m in marks):
            return text, "plain", n, None, None
        units = SkipList(widths)
        start, end = (units.code_points_before(r) for r in sorted((a % (n + 1), b % (n + 1))))
        prefix, suffix = before_prefix + text[:start], before_suffix + text[end:]
        form, first = ("spm", suffix + prefix) if order % 100 < suffix_first else ("psm", prefix + suffix)
        return first + before_middle + text[start:end], form, n, start, end - start

    def compute(texts: list, keys: list) -> Sequence[Sequence]:
        return list(zip(*(rearrange(t or "", k) for t, k in zip(texts, keys))))

    return add_columns(docs, [text_col, id_col], {
        "example": T.StringType(), "form": T.StringType(), "n_units": T.LongType(), "prefix_chars": T.LongType(),
        "middle_chars": T.LongType()}, compute)


def restored(example: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that an example was made of."""
    prefix, suffix, middle = (f"\\Q{m}\\E" for m in marks)
    return (F.when(form == "psm", F.regexp_replace(example, f"(?s)^{prefix}(.*?){suffix}(.*?){middle}(.*)", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(example, f"(?s)^{suffix}(.*?){prefix}(.*?){middle}(.*)", "$2$3$1"))
            .otherwise(example))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with SHA-256 sums of its example and of the text restored from that."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest(F.col("example")).alias("output_sha256"),
                       digest(restored(F.col("example"), F.col("form"))).alias("restored_sha256"))
