"""Publication time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A full date and time with ``Z`` or a numeric offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_published_at(text: Column | str) -> Column:
    """ISO-8601 text with ``Z`` or a numeric offset -> TIMESTAMP (an instant).

    Fractions are kept to the microsecond; any other text gives NULL, such as
    a partial date, a time without an offset or text with blanks around it.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(INSTANT_PATTERN), t.try_cast("timestamp"))


def utc_wall_time(ts: Column | str) -> Column:
    """An instant's date and time in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), t.cast("timestamp_ntz"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_wall_time(ts)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return utc_wall_time(ts).cast("date")


def utc_year_start(year: int) -> Column:
    """The instant 1 January ``year`` 00:00:00 UTC as a TIMESTAMP literal."""
    import datetime as _dt
    micros = int(_dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))
