"""Bulk integrity checks that return the violating rows with a rule name.

Each check adds a flag per row; ``violations`` turns the flags into one
``(table_name, row_key, rule, column_name)`` row per broken rule, so a caller
can quarantine those rows or fail the load.  Null values pass every rule
except ``not_null``, as in SQL constraints.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    broken: Column


def not_null(col: str) -> Rule:
    return Rule("not_null", col, F.col(col).isNull())


def max_length(col: str, n: int) -> Rule:
    """``VARCHAR(n)``: length in characters over ``n``."""
    return Rule("length", col, F.coalesce(F.length(col) > n, F.lit(False)))


def fits_decimal(col: str, precision: int, scale: int) -> Rule:
    """``DECIMAL(p, s)`` range: broken when the value does not fit (``try_cast`` gives null on overflow)."""
    c = F.col(col)
    return Rule("domain", col, c.isNotNull() & c.try_cast(f"decimal({precision},{scale})").isNull())


def check(col: str, ok: Column) -> Rule:
    """``CHECK (ok)``: broken when ``ok`` is false (a null passes)."""
    return Rule("check", col, F.coalesce(~ok, F.lit(False)))


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Flag every row whose non-null key occurs on more than one row (``UNIQUE``)."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    for k in keys:
        dup = dup.filter(F.col(k).isNotNull())
    dup = dup.select(*keys, F.lit(True).alias(flag))
    return df.join(dup, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_missing_parent(df: DataFrame, cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str],
                        flag: str) -> DataFrame:
    """Flag rows whose non-null reference matches no parent key (``REFERENCES``)."""
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct() \
        .withColumn("_found", F.lit(True))
    j = df.join(keys, list(cols), "left")
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return j.withColumn(flag, present & F.col("_found").isNull()).drop("_found")


def violations(df: DataFrame, table: str, row_key: Column, rules: Sequence[Rule]) -> DataFrame:
    """One row per broken rule per row: ``table_name, row_key, rule, column_name``."""
    tags = F.array(*[F.when(r.broken, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name")))
                     for r in rules])
    found = df.select(row_key.alias("row_key"), F.filter(tags, lambda t: t.isNotNull()).alias("_v"))
    return found.select(F.lit(table).alias("table_name"), "row_key", F.explode("_v").alias("v")).select(
        "table_name", "row_key", "v.rule", "v.column_name")


def split_clean(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Rows breaking no rule, and the other rows with the names of the rules they break."""
    tags = F.array(*[F.when(r.broken, F.lit(f"{r.rule}:{r.column}")) for r in rules])
    tagged = df.withColumn("_reglas", F.filter(tags, lambda t: t.isNotNull()))
    clean = tagged.filter(F.size("_reglas") == 0).drop("_reglas")
    bad = tagged.filter(F.size("_reglas") > 0).withColumn("reglas", F.array_join("_reglas", ",")).drop("_reglas")
    return clean, bad
