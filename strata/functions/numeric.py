"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_keep_nan(x: Column, lo: float, hi: float) -> Column:
    """Clip ``x`` to ``[lo, hi]``.  A NaN stays NaN (``least``/``greatest``
    alone would turn it into ``hi``), so a diverged model shows as NaN."""
    return F.when(F.isnan(x), x).otherwise(
        F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def array_dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def non_finite_count(arr: Column) -> Column:
    """Number of NaN or infinite entries of a numeric array."""
    return F.size(F.filter(arr, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf")))))


def seeded_hash_key(seed: int, col: Column) -> Column:
    """Lower-case hex md5 of ``'<seed>:<value>'``: a seeded pseudo-random
    order that any SQL engine can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def sig_digits(x: Column, digits: int = 12) -> Column:
    """Format with ``digits`` significant digits (``%g`` style), dropping
    trailing zeros of the mantissa and a bare trailing point."""
    s = F.format_string(f"%.{digits}g", x)
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    return F.regexp_replace(s, r"\.(e|$)", "$1")
