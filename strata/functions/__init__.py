"""Column expressions used across the jobs."""

from strata.functions.numeric import (
    array_dot, clip_keep_nan, is_finite, non_finite_count, seeded_hash_key,
    sig_digits,
)
from strata.functions.text import strip_line, split_blanks

__all__ = [
    "array_dot", "clip_keep_nan", "is_finite", "non_finite_count",
    "seeded_hash_key", "sig_digits", "strip_line", "split_blanks",
]
