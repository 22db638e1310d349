"""Written intermediate tables and table-wide row numbers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.session import shared_dir

#: monotonically_increasing_id holds the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def read_documents(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    """A table of the folder ``base_dir``, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def work_folder(spark: SparkSession, job: str) -> str:
    """The name of a new folder for one run of ``job`` in the cluster's shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, with its lineage cut there.

    A lost executor costs a new read of the files, not a new run of what made them.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def among_first(n: str | int, sample: int) -> Column:
    """Whether a row may be among the ``sample`` of ``n`` rows with the least ``xxhash64("doc_id")``.

    Holds for about twice as many rows, so that those to sort for an exact
    draw don't grow with the number of tasks.
    """
    return (F.xxhash64("doc_id") / float(1 << 64) + 0.5) * (F.col(n) if isinstance(n, str) else n) <= 2 * sample


def number_rows(df: DataFrame, order: Sequence[str], row: str = "row") -> DataFrame:
    """``df`` with the gapless place of each row (from 0) in the order of the columns ``order``.

    The rows are sorted by range partitions, so a value that many rows share
    is split as soon as a later column of ``order`` tells its rows apart.
    Each row keeps its place within its partition, and the partition's first
    place is the sum of the sizes before it: one row per partition, the only
    data that meets in one task or is broadcast.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(ranged.withColumn("_id", F.monotonically_increasing_id()), "numbered_rows")
    placed = placed.select("*", F.shiftright("_id", PLACE_BITS).alias("_part"),
                           F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1).alias("_place")).drop("_id")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return placed.join(F.broadcast(first), "_part").withColumn(row, F.col("_first") + F.col("_place")).drop(
        "_part", "_place", "_first")
