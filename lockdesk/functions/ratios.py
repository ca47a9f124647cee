"""Null-safe arithmetic for ratios of sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, null when den is null or zero (ANSI mode would raise)."""
    den = den.cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def dbl(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def zero_if_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double"), F.lit(0.0))
