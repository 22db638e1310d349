"""Comparison helpers: a Spark result against plain SQL run by DuckDB on the same Parquet files."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from cuadra.sources.schemas import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def written_plans(monkeypatch, job) -> list[str]:
    """The plans of all tables that ``job`` writes as Parquet."""
    from pyspark.sql import DataFrameWriter
    plans, parquet = [], DataFrameWriter.parquet

    def write(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        parquet(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", write)
        job()
    return plans


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def sql_rows(base_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(base_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(r) for r in cur.fetchall())


def assert_same_as_sql(df, base_dir: str, sql: str):
    cols, expected = sql_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
