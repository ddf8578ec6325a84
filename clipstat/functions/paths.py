"""Facts derived from a bronze file's path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_from_path(path: Column | str) -> Column:
    """The four digits after the first ``year=`` that is followed by four digits.

    ``year=20151`` gives 2015 and ``year=0000`` gives 0; a path without such a
    segment gives NULL (``regexp_extract`` yields ``""`` then, hence ``try_cast``).
    """
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"year=(\d{4})", 1).try_cast("int")


def is_json_name(path: Column | str) -> Column:
    """True when the path ends in ``.json`` exactly (case-sensitive)."""
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".json")


def is_dated(year: Column) -> Column:
    """A usable path year: present and not zero."""
    return year.isNotNull() & (year != 0)
