"""Writes to several tables that readers see all at once, or not at all.

A store is a folder of tables.  A run writes each of its tables into a new
folder, and last of all one record that names these folders.  Readers go by
the records, so what a stopped run left behind is never read, and a run that
is repeated under its name writes anew or, once finished, not at all.  One
process writes to a store at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD = T.StructType([T.StructField("number", T.LongType()), T.StructField("run", T.StringType()), T.StructField("table", T.StringType()),
                       T.StructField("path", T.StringType()), T.StructField("replaces", T.BooleanType())])


def records(spark: SparkSession, store: str) -> list:
    """The tables that finished runs have written, in the order of the runs: one row for each table of a run."""
    try:
        found = spark.read.schema(RECORD).parquet(f"{store}/_runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(found.collect(), key=lambda r: (r.number, r.table))


def finished(spark: SparkSession, store: str, run: str) -> bool:
    return any(r.run == run for r in records(spark, store))


def read_table(spark: SparkSession, store: str, table: str, schema: T.StructType, run: str | None = None) -> DataFrame:
    """The rows of ``table`` from all finished runs, or from ``run`` alone; no rows if none has written it."""
    paths: list[str] = []
    for r in records(spark, store):
        if r.table == table and run in (None, r.run):
            paths = [r.path] if r.replaces else [*paths, r.path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_tables(spark: SparkSession, store: str, run: str, added: Mapping[str, DataFrame], replaced: Mapping[str, DataFrame] | None = None) -> None:
    """Add rows to the tables ``added`` and put ``replaced`` in place of others, all in one step at the end.

    Does nothing if ``run`` has finished before.
    """
    done = records(spark, store)
    if any(r.run == run for r in done):
        return
    rows, number = [], 1 + max((r.number for r in done), default=0)
    for replaces, tables in ((False, added), (True, replaced or {})):
        for table, df in tables.items():
            path = f"{store}/{table}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            rows.append((number, run, table, path, replaces))
    # one file, which appears whole by a single rename
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{store}/_runs")
