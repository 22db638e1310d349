"""Text clean-up expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_key(col: Column | str) -> Column:
    """Trimmed, lower-case text: the form used to compare cities and statuses."""
    return F.lower(trim_ws(col))


def equals_clean(col: Column | str, value: str) -> Column:
    """``col`` equals ``value`` after trimming white space, ignoring case."""
    return clean_key(col) == F.lit(value.strip().lower())
