"""Coercion of dirty count text (views, likes, comments) into BIGINT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PLAIN_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def coerce_count(text: Column | str) -> Column:
    """Count text -> BIGINT, truncated toward zero; anything that isn't a number within 64 bits gives 0."""
    return F.coalesce(parse_count(text), F.lit(0).cast("long"))


def parse_count(text: Column | str) -> Column:
    """Count text -> BIGINT, truncated toward zero; anything else gives NULL.

    Plain decimals keep full 64-bit precision by casting their integer part;
    exponent forms go through DECIMAL. ``try_cast`` keeps this independent of
    ANSI mode.
    """
    t = F.col(text) if isinstance(text, str) else text
    is_number = t.rlike(NUMBER_PATTERN)
    is_plain = t.rlike(_PLAIN_PATTERN)
    int_part = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    int_part = F.when(int_part.isin("", "+", "-"), F.lit("0")).otherwise(int_part)
    plain_value = int_part.try_cast("long")
    exact = t.try_cast("decimal(38,18)")
    exp_value = F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact))
    return F.when(is_plain, plain_value).when(is_number, exp_value.try_cast("long"))


def count_text_kind(text: Column | str) -> Column:
    """Classifies raw count text as 'missing', 'invalid' or 'number'."""
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.isNull(), F.lit("missing"))
            .when(t.rlike(NUMBER_PATTERN), F.lit("number"))
            .otherwise(F.lit("invalid")))


def is_fractional_number(text: Column | str) -> Column:
    """A number whose digits after the decimal point are not all zero."""
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(NUMBER_PATTERN) & t.rlike(r"\.[0-9]*[1-9]")


def is_negative_number(text: Column | str) -> Column:
    """A number whose value is below zero."""
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(NUMBER_PATTERN) & (t.try_cast("double") < 0)
