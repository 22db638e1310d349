"""Table updates as new snapshots.

Parquet tables are immutable, so an update returns the next snapshot.  Each
operator is a join or a projection; none touches the input files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE t SET a = e1, b = e2 WHERE cond``: every right-hand side sees the old row.

    A null condition updates nothing; no matching row is no error.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})


def apply_deltas(df: DataFrame, deltas: DataFrame, keys: Sequence[str], col: str, delta_col: str = "delta") -> DataFrame:
    """``SET col = col + delta WHERE key = k`` for a table of deltas; several deltas of a key add up."""
    summed = deltas.groupBy(*keys).agg(F.sum(delta_col).alias("_delta"))
    out = df.join(summed.hint("merge"), list(keys), "left")
    return out.withColumn(col, (F.col(col) + F.coalesce(F.col("_delta"), F.lit(0))).cast(df.schema[col].dataType)) \
        .drop("_delta").select(*df.columns)


def update_from_aggregate(parent: DataFrame, child: DataFrame, keys: Sequence[str], col: str, agg: Column) -> DataFrame:
    """``SET col = (SELECT agg FROM child WHERE child.key = parent.key)``: null when there are no children."""
    values = child.groupBy(*keys).agg(agg.alias("_v"))
    return parent.join(values, list(keys), "left").withColumn(col, F.col("_v")).drop("_v").select(*parent.columns)


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """``DEFAULT`` values for columns the input omits; explicit nulls of present columns stay null."""
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def versioned_update(df: DataFrame, deltas: DataFrame, keys: Sequence[str], col: str = "saldo",
                     version_col: str = "version", stamp_col: str = "ultima_modificacion",
                     as_of: dt.datetime | None = None, delta_col: str = "delta") -> DataFrame:
    """Apply deltas, raise ``version`` once per delta row and stamp the changed rows."""
    summed = deltas.groupBy(*keys).agg(F.sum(delta_col).alias("_delta"), F.count(F.lit(1)).alias("_n"))
    out = df.join(summed, list(keys), "left")
    touched = F.col("_n").isNotNull()
    stamp = F.lit(as_of).cast(T.TimestampNTZType()) if as_of is not None else F.localtimestamp()
    return out.withColumns({
        col: F.when(touched, (F.col(col) + F.col("_delta")).cast(df.schema[col].dataType)).otherwise(F.col(col)),
        version_col: (F.col(version_col) + F.coalesce(F.col("_n"), F.lit(0))).cast(df.schema[version_col].dataType),
        stamp_col: F.when(touched, stamp).otherwise(F.col(stamp_col)),
    }).drop("_delta", "_n").select(*df.columns)


def atomic_groups(changes: DataFrame, group_col: str, valid: Column, rolled_back: DataFrame | None = None) -> DataFrame:
    """All changes of a group, or none: a group with one invalid change (or rolled back) keeps none."""
    ok = changes.groupBy(group_col).agg(F.bool_and(F.coalesce(valid, F.lit(False))).alias("_ok")).filter("_ok")
    if rolled_back is not None:
        ok = ok.join(rolled_back.select(group_col), group_col, "left_anti")
    return changes.join(ok.select(group_col), group_col, "left_semi")
