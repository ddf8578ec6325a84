"""Tag list handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_tags(tags: Column | str, missing: str | None = "nan") -> Column:
    """A tag list as one comma-joined text.

    Elements are kept unchanged and in order (NULL elements are left out),
    ``[]`` gives ``""`` and a NULL list gives ``missing`` (``"nan"`` by default,
    the text a missing list turns into when stringified).
    """
    t = F.col(tags) if isinstance(tags, str) else tags
    joined = F.array_join(t, ",")
    return joined if missing is None else F.coalesce(joined, F.lit(missing))


def normalize_tags(parsed: Column, raw_text: Column) -> Column:
    """Tags parsed as ARRAY<STRING>, or a one-element list when the JSON value was a scalar.

    ``parsed`` is the field read with an array schema (NULL when the value was
    not a list); ``raw_text`` is the same field read as STRING (NULL for JSON null).
    """
    return F.when(parsed.isNotNull(), parsed).when(raw_text.isNotNull(), F.array(raw_text))
