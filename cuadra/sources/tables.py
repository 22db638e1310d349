"""Typed reads of the Parquet tables and the standard clean-up of a load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


#: Rows that a task holds at most, about, where ``tasks_for`` sets the number of tasks.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame) -> int:
    """Number of tasks to deal ``df`` out to, so that the memory of each doesn't grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once (nulls compare equal)."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col``.

    A grouped ``max`` over a struct led by ``order_col``: it is combined map
    side, so a key with many versions never gathers its rows in one task.
    Rows tied on the key and ``order_col`` are copies, so the choice among
    them does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_v")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in df.columns if c not in keys]).select(*df.columns)


def current_customers(clientes: DataFrame) -> DataFrame:
    """Per ``cliente_id`` the customer row delivered last (greatest ``actualizado_en``)."""
    return latest_per_key(clientes.filter(F.col("cliente_id").isNotNull()), "cliente_id", "actualizado_en")


def multi_site_read(sites: dict[str, DataFrame], site_col: str = "sucursal") -> DataFrame:
    """Read same-schema tables of several sites as one, labelled by site.

    A site may be any DataFrame (Parquet folder, JDBC read, ...).  A table
    that already carries ``site_col`` keeps its own value.
    """
    frames = []
    for site, df in sites.items():
        if site_col not in df.columns:
            df = df.withColumn(site_col, F.lit(site))
        frames.append(df)
    if not frames:
        raise ValueError("no sites given")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
