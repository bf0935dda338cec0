"""Text line helpers for raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_line(line: Column) -> Column:
    """Drop one trailing carriage return, then leading and trailing spaces
    and tabs."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.regexp_replace(no_cr, "^[ \t]+|[ \t]+\\z", "")


def split_blanks(s: Column) -> Column:
    """Split on runs of spaces and tabs."""
    return F.split(s, "[ \t]+")
