import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cuadra.plans import search_copy
from cuadra.sources.tables import distinct_rows, read_table
from tests.helpers import rows_of


def rows_read(df) -> int:
    """Rows that a query's scan has read from the files, before any filter."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.collectToPython()
    leaf = plan.collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_searches_skip_files(spark, tmp_path, folder):
    """The copy holds every sale once, a search finds what the table has and reads a part of it, and an unknown id next to nothing."""
    ventas = distinct_rows(read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "ventas")).cache()
    search_copy.write_search_copy(ventas, str(tmp_path))
    copy = spark.read.parquet(str(tmp_path / "copia"))
    assert rows_of(copy) == rows_of(ventas.select(*copy.columns))
    report = {r.campo: r for r in search_copy.search_report(copy).collect()}
    n = ventas.count()
    for c in search_copy.SEARCHED:
        r = report[c]
        assert (r.filas, r.valores) == (n, ventas.select(c).distinct().count())
        assert r.archivos >= 64 and r.archivos_por_valor <= r.archivos / 2
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        some = ventas.orderBy(F.xxhash64("id")).first()
        for c in search_copy.SEARCHED:
            found = copy.filter(F.col(c) == F.lit(some[c]))
            assert rows_of(found) == rows_of(ventas.filter(F.col(c) == F.lit(some[c])).select(*copy.columns))
            assert rows_read(found) < n / 2, c
        inside = ventas.agg(F.max("id")).first()[0] - 1
        unknown = next(k for k in range(inside, 0, -1) if ventas.filter(F.col("id") == k).isEmpty()) if ventas.count() < inside else inside + 2
        assert rows_read(copy.filter(F.col("id") == unknown)) < n / 20
        assert rows_read(copy.filter(F.col("fecha_venta") == F.lit(dt.date(1990, 1, 1)))) == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        ventas.unpersist()


def test_no_sales(spark, sf0001, tmp_path):
    search_copy.write_search_copy(read_table(spark, sf0001, "ventas").limit(0), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "copia")).count() == 0


def test_tasks_grow_with_the_table(spark, sf0001, tmp_path, monkeypatch):
    """With at most 100 rows a task, the report deals its rows out to as many tasks as that takes, and stays the same."""
    from cuadra.sources import tables
    search_copy.write_search_copy(read_table(spark, sf0001, "ventas"), str(tmp_path))
    copy = spark.read.parquet(str(tmp_path / "copia"))
    before = rows_of(search_copy.search_report(copy))
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    report = search_copy.search_report(copy)
    assert f"{-(-copy.count() // 100)}), REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    assert rows_of(report) == before
