"""Table layout: range and hash partitioned writes, pruned reads, footprints and retention.

A range-partitioned table is written with ``partitionBy`` on columns derived
from the date (``anio``, ``mes``); a hash layout adds ``bucket`` =
``pmod(key, modulus)``.  Readers get the derived partition predicates added
to their date and key filters, so Spark prunes folders at file listing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def year_bounds(years: Sequence[int]) -> list[tuple[int, dt.date, dt.date]]:
    """Yearly partitions ``[1 January, next 1 January)``."""
    return [(y, dt.date(y, 1, 1), dt.date(y + 1, 1, 1)) for y in years]


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def route_by_range(df: DataFrame, date_col: str, bounds: Sequence[tuple[int, dt.date, dt.date]],
                   part_col: str = "anio") -> DataFrame:
    """Tag each row with the partition whose ``[from, to)`` holds ``date_col``; null when none does."""
    d = F.col(date_col)
    expr: Column = F.lit(None).cast("int")
    for value, lo, hi in reversed(list(bounds)):
        expr = F.when((d >= F.lit(lo)) & (d < F.lit(hi)), F.lit(value)).otherwise(expr)
    return df.withColumn(part_col, expr)


def dedup_in_ranges(df: DataFrame, range_cols: Sequence[str]) -> DataFrame:
    """Drop exact repeated rows after a range shuffle on ``range_cols``.

    Copies share every column, so they meet in the same range; the
    de-duplication then needs no second exchange, and each task holds a
    contiguous slice of ``range_cols`` and writes few partition folders.
    """
    return df.repartitionByRange(*[F.col(c) for c in range_cols]).dropDuplicates()


def write_partitioned(df: DataFrame, path: str, part_cols: Sequence[str], mode: str = "errorifexists") -> None:
    df.write.mode(mode).partitionBy(*part_cols).parquet(path)


def write_partition_dynamic(df: DataFrame, path: str, part_cols: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*part_cols).parquet(path))


def date_partition_filter(date_col: str, lo: dt.date | None, hi: dt.date | None,
                          year_col: str = "anio", month_col: str | None = "mes") -> Column:
    """``lo <= date_col <= hi`` plus the same bound on the derived partition columns."""
    d = F.col(date_col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (d >= F.lit(lo))
        if month_col:
            cond = cond & ((F.col(year_col) * 100 + F.col(month_col)) >= lo.year * 100 + lo.month)
        else:
            cond = cond & (F.col(year_col) >= lo.year)
    if hi is not None:
        cond = cond & (d <= F.lit(hi))
        if month_col:
            cond = cond & ((F.col(year_col) * 100 + F.col(month_col)) <= hi.year * 100 + hi.month)
        else:
            cond = cond & (F.col(year_col) <= hi.year)
    return cond


def bucket_of(key: Column | str, modulus: int) -> Column:
    """Non-negative remainder of the key: the hash bucket of the hybrid layout."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(k, F.lit(modulus)).cast("int")


def key_bucket_filter(key_col: str, value: int, modulus: int, bucket_col: str = "bucket") -> Column:
    """``key = value`` plus the bucket predicate that prunes the other buckets."""
    return (F.col(key_col) == F.lit(value)) & (F.col(bucket_col) == F.lit(value % modulus))


def partition_distribution(df: DataFrame, part_cols: Sequence[str], date_col: str | None = None) -> DataFrame:
    """Rows per partition, with the first and last date when ``date_col`` is given."""
    aggs = [F.count(F.lit(1)).alias("filas")]
    if date_col:
        aggs += [F.min(date_col).alias("primera"), F.max(date_col).alias("ultima")]
    return df.groupBy(*part_cols).agg(*aggs)


def partition_footprint(spark: SparkSession, table_path: str, part_col: str, expected: Sequence[int]) -> DataFrame:
    """Existence, data-file count and stored bytes of each expected partition value.

    The files are listed, one row for each; none is opened.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path)
             .groupBy(part_col).agg(F.count(F.lit(1)).alias("archivos"), F.sum("length").alias("bytes")))
    want = spark.range(len(expected)).select(
        F.element_at(F.array(*[F.lit(int(v)) for v in expected]), (F.col("id") + 1).cast("int")).alias(part_col))
    return (want.join(files, part_col, "left")
            .select(F.col(part_col).cast("int").alias(part_col),
                    (F.coalesce(F.col("archivos"), F.lit(0)) > 0).alias("existe"),
                    F.coalesce(F.col("archivos"), F.lit(0)).cast("bigint").alias("archivos"),
                    F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lay rows out by ``keys``: range partitions, sorted inside, so Parquet min/max skip files."""
    cols = [F.col(k) for k in keys]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def with_z_value(df: DataFrame, cols: Sequence[str], bits: int = 6, z_col: str = "_z") -> DataFrame:
    """Add the place of each row on a curve that keeps rows close which are close in all of ``cols`` at once.

    Each column's value is replaced by its quantile (of ``2 ** bits``), so
    that skewed columns are cut as finely as even ones, and the quantiles'
    bits are interleaved.  Dates count as days.
    """
    number = {f"_z_{c}": (F.unix_date(c) if df.schema[c].dataType.typeName() == "date" else F.col(c)).cast("double") for c in cols}
    n, inf = 1 << bits, float("inf")
    numbers = df.withColumns(number)
    cuts = numbers.approxQuantile(list(number), [k / n for k in range(1, n)], 1 / (4 * n))
    # a frequent value spans several quantiles and counts as the last of them
    ranks = [{bound: k for k, bound in enumerate(bounds or [0.0], 1)} for bounds in cuts]
    found = Bucketizer(splitsArray=[[-inf, *r, inf] for r in ranks], inputCols=list(number), outputCols=[f"{c}_q" for c in number],
                       handleInvalid="keep").transform(numbers)
    z = F.lit(0).cast("long")
    for place, (c, rank) in enumerate(zip(number, ranks)):
        quantile = F.get(F.array(*[F.lit(k) for k in (0, *rank.values(), 0)]), F.col(f"{c}_q").cast("int"))
        for k in range(bits):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(quantile, k).bitwiseAND(1).cast("long"), k * len(cols) + place))
    return found.select(*df.columns, z.alias(z_col))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (never one handed in by a caller)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
