"""Decimal money expressions; money is never a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_TYPE = T.DecimalType(38, 2)


def line_amount(qty: Column | str, price: Column | str) -> Column:
    """``cantidad x precio_unitario`` in decimal; null when either factor is null."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return q.cast(T.DecimalType(10, 0)) * p


def money_sum(col: Column | str) -> Column:
    """``SUM`` of a decimal column as decimal(38,2); null over no non-null values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM_TYPE)


def signed_amount(kind: Column | str, amount: Column | str, debit: str = "DEBITO") -> Column:
    """``-monto`` for a debit leg, ``+monto`` for any other kind."""
    k = F.col(kind) if isinstance(kind, str) else kind
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(k == F.lit(debit), -a).otherwise(a)


def to_cents(col: Column | str) -> Column:
    """Decimal money as an exact count of cents (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast(T.LongType())


def from_cents(col: Column | str, dtype: T.DecimalType = T.DecimalType(15, 2)) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(dtype)


def fitting(new: str, old: str, dtype: T.DecimalType) -> Column:
    """``new`` in the type of a table's column; an amount too large for it leaves ``old``."""
    cast = F.col(new).try_cast(dtype)
    return F.when(F.col(new).isNotNull() & cast.isNull(), F.col(old)).otherwise(cast)


def average_money(col: str) -> Column:
    """The average of a decimal(p, 2) column, rounded once, half up, to 2 places."""
    cents, n = F.sum(F.col(col) * 100).cast("decimal(38,0)"), F.count(col)
    # divided as whole numbers: a decimal quotient would be rounded before this rounding
    half_up = F.call_function("div", F.abs(cents) * 2 + n, (n * 2).cast("decimal(38,0)")).cast("decimal(20,0)")
    return F.when(n > 0, F.signum(cents).cast("int") * half_up / F.lit(100))
