"""Engagement arithmetic with explicit zero-view semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def engagement_rate(views: Column | str, likes: Column | str, comments: Column | str,
                    on_zero_views: str = "signed_infinity") -> Column:
    """(likes + comments) / views as DOUBLE.

    With zero views the default gives 0.0 for a zero numerator and a signed
    Infinity otherwise; ``on_zero_views="null"`` gives NULL and ``"zero"`` 0.0.
    The numerator is summed in DOUBLE so huge counts cannot overflow.
    """
    v = F.col(views) if isinstance(views, str) else views
    num = (F.col(likes) if isinstance(likes, str) else likes).cast("double") + \
        (F.col(comments) if isinstance(comments, str) else comments).cast("double")
    ratio = num / v.cast("double")
    if on_zero_views == "signed_infinity":
        zero = (F.when(num > 0, F.lit(_INF)).when(num < 0, F.lit(-_INF)).otherwise(F.lit(0.0)))
    elif on_zero_views == "null":
        zero = F.lit(None).cast("double")
    elif on_zero_views == "zero":
        zero = F.lit(0.0)
    else:
        raise ValueError(f"unknown on_zero_views: {on_zero_views!r}")
    return F.when(v == 0, zero).otherwise(ratio)


def coverage_shares(other_views: Column, total_views: Column) -> tuple[Column, Column]:
    """(other share, classified share); both NULL when the total is zero."""
    share = F.when(total_views != 0, other_views.cast("double") / total_views.cast("double"))
    return share, F.lit(1.0) - share
