"""Cleaning of measured values and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a leading-dot fraction.
# Exponents, NaN, Infinity and type suffixes such as "1d" are not plain decimals.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that comparisons follow SQL rather than IEEE ordering."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def decimal_or_null(text: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL (M, T, empty, NaN, 1d)."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def normalize_station(c: Column | str) -> Column:
    """Station id trimmed and upper-cased, with K prefixed unless it starts with K or P (PHX stays PHX)."""
    s = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(s.startswith("K") | s.startswith("P"), s).otherwise(F.concat(F.lit("K"), s))


def is_infinite(c: Column) -> Column:
    return (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
