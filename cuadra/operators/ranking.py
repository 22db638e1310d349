"""Ranking operators that stay distributed.

``top_n_per_group`` keeps the ``row_number`` filter next to its window so
Catalyst inserts a partial group limit before the shuffle: a hot group sends
at most ``n`` rows per map task.  ``global_rank`` and ``increasing_ids`` give
table-wide ranks and keys without an unpartitioned window, which would run
in a single task.  Where places are summed over ranges, the ranges are written
first: computed again, they might be cut elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.session import run_dir

#: monotonically_increasing_id holds the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def top_n_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], n: int,
                    rank_col: str = "rn") -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY group ORDER BY order) <= n``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def distinct_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "posicion") -> DataFrame:
    """The first ``k`` distinct rows by ``order``, numbered from 1, without de-duplicating the whole input.

    ``order`` must determine a row up to exact copies.  A ``dense_rank``
    limit lets copies tie, and Spark applies it in every task before the
    single-partition exchange, so only the rows of the ``k`` best keys (with
    their copies) move; those few rows are then de-duplicated and numbered.
    """
    w = Window.orderBy(*order)
    best = df.withColumn("_dr", F.dense_rank().over(w)).filter(F.col("_dr") <= k).drop("_dr")
    return top_n_per_group(best.dropDuplicates().withColumn("_one", F.lit(1)), ["_one"], order, k, rank_col).drop("_one")


def increasing_ids(df: DataFrame, order: Sequence[Column], start: Column | int, id_col: str) -> DataFrame:
    """Unique ids, increasing with ``order``, from ``start`` up; gaps are allowed.

    A range-partitioned sort makes the partition index follow ``order``, so
    ``monotonically_increasing_id`` taken right after it increases with it.
    ``order`` should end in a unique column: the row order inside each range
    is then fixed, and a recomputed task assigns the same ids.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    ordered = df.orderBy(*order)
    return ordered.withColumn(id_col, base + F.monotonically_increasing_id())


def written_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` sorted over ranges and written, with the range (``_part``) of each row and its place there (``_place``)."""
    path = run_dir(df.sparkSession, "ranges")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path).select(
        "*", F.shiftright("_id", PLACE_BITS).alias("_part"), F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1).alias("_place")).drop("_id")


def before_ranges(ranges: DataFrame, size: Column) -> DataFrame:
    """``_part`` and ``_first``, the sum of ``size`` over the ranges before: one row a range, so it may be broadcast."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(ranges.groupBy("_part").agg(F.sum(size).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))


def number_rows(df: DataFrame, order: Sequence[str | Column], row: str = "row") -> DataFrame:
    """``df`` with the gapless place of each row (from 0) in the given order.

    A value that many rows share is split over ranges as soon as a later
    column of ``order`` tells its rows apart.
    """
    ranges = written_ranges(df, order)
    return ranges.join(before_ranges(ranges, F.lit(1)), "_part").withColumn(row, F.col("_first") + F.col("_place")).drop(
        "_part", "_place", "_first")


def global_rank(df: DataFrame, value_col: str, rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """``RANK() OVER (ORDER BY value_col)``: ties share a rank and leave gaps; nulls rank last.

    Works on the histogram of distinct values: each range counts the rows
    before each value inside it, and the totals of the earlier ranges are
    added.  Equal values always share a range.
    """
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    ranges = written_ranges(df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")), [order])
    inside = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    local = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    ranks = local.join(before_ranges(ranges, F.col("_n")), "_part").select(
        F.col(value_col).alias("_v"), (F.lit(1) + F.col("_first") + F.col("_before")).cast(T.IntegerType()).alias(rank_col))
    return df.join(ranks, F.col(value_col).eqNullSafe(F.col("_v")), "left").drop("_v")
