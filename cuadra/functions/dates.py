"""Date and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def business_id(prefix: str, ts: Column | str, seq: Column | str) -> Column:
    """``PREFIX-yyyyMMdd-HHmmss-seq``: a readable id made unique by the request sequence."""
    t = F.col(ts) if isinstance(ts, str) else ts
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.concat(F.lit(prefix + "-"), F.date_format(t, "yyyyMMdd-HHmmss"), F.lit("-"), s.cast("string"))


def elapsed_ms(t0: Column | str, t1: Column | str) -> Column:
    """Total milliseconds from ``t0`` to ``t1``."""
    a = F.col(t0) if isinstance(t0, str) else t0
    b = F.col(t1) if isinstance(t1, str) else t1
    return F.timestamp_diff("MILLISECOND", a, b)
