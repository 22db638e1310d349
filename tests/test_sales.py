import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuadra.plans import sales
from cuadra.session import run_dir
from cuadra.sources.tables import read_table
from tests.helpers import assert_same_as_sql, rows_of

CASES = [
    ("run_period_summary", "PERIOD_SUMMARY_SQL"),
    ("run_customer_recent_sales", "CUSTOMER_RECENT_SALES_SQL"),
    ("run_branch_daily_sales", "BRANCH_DAILY_SALES_SQL"),
    ("run_top_sellers_per_branch", "TOP_SELLERS_PER_BRANCH_SQL"),
    ("run_duplicate_sale_report", "DUPLICATE_SALE_REPORT_SQL"),
    ("run_monthly_branch_sales", "MONTHLY_BRANCH_SALES_SQL"),
    ("run_customer_yearly_sales", "CUSTOMER_YEARLY_SALES_SQL"),
    ("run_product_customer_reach", "PRODUCT_CUSTOMER_REACH_SQL"),
    ("run_sales_partitioned_load", "SALES_PARTITIONED_LOAD_SQL"),
    ("run_sales_hybrid_load", "SALES_HYBRID_LOAD_SQL"),
    ("run_month_partition_load", "MONTH_PARTITION_LOAD_SQL"),
    ("run_sales_retention", "SALES_RETENTION_SQL"),
    ("run_sales_clustered_copy", "SALES_CLUSTERED_COPY_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(sales, job)(spark, sf001), sf001, getattr(sales, sql))


@pytest.mark.parametrize("job,sql", CASES[:8])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(getattr(sales, job)(spark, odd_dir), odd_dir, getattr(sales, sql))


def test_hot_customer_recent_sales(spark, sf001):
    v = read_table(spark, sf001, "ventas")
    got = sales.customer_recent_sales(v, customer=1)
    assert got.count() == 100
    assert [r.posicion for r in got.orderBy("posicion").collect()] == list(range(1, 101))


def test_flat_and_partitioned_agree(spark, sf001):
    v = read_table(spark, sf001, "ventas")
    out = run_dir(spark, "test_layouts")
    sales.load_partitioned_sales(v, f"{out}/t", f"{out}/q")
    part = spark.read.parquet(f"{out}/t")
    assert rows_of(sales.period_summary(part, partitioned=True)) == rows_of(sales.period_summary(v))
    assert rows_of(sales.branch_daily_sales(part, partitioned=True)) == rows_of(sales.branch_daily_sales(v))
    plan = sales.period_summary(part, partitioned=True)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "anio" in plan
    sales.load_hybrid_sales(v, f"{out}/h")
    hyb = spark.read.parquet(f"{out}/h")
    flat = sales.customer_recent_sales(v.filter(F.col("fecha_venta") < F.lit(dt.date(2025, 1, 1))), customer=1)
    assert rows_of(sales.customer_recent_sales(hyb, customer=1, buckets=4)) == rows_of(flat)


def test_footprint(spark, sf001):
    fp = {r.anio: r for r in sales.run_partition_footprint(spark, sf001).collect()}
    assert sorted(fp) == list(range(2019, 2026))
    for y in range(2019, 2026):
        assert fp[y].existe == (2020 <= y <= 2024)
        assert (fp[y].archivos > 0) == fp[y].existe and (fp[y].bytes > 0) == fp[y].existe


def test_retention_keeps_later_years(spark, sf001):
    assert sales.retention_limit_year(dt.date(2025, 3, 31), 24) == 2023
    assert sales.retention_limit_year(dt.date(2025, 1, 31), 1) == 2024
    assert sales.retention_limit_year(dt.date(2025, 1, 31), 2) == 2024
    assert sales.retention_limit_year(dt.date(2025, 1, 31), 13) == 2023


def test_partitioned_copy_with_new_ids(spark, sf001):
    v = read_table(spark, sf001, "ventas")
    out = run_dir(spark, "test_renumber")
    sales.load_partitioned_sales(v, f"{out}/t", f"{out}/q", renumber_from=1)
    t = spark.read.parquet(f"{out}/t")
    q = spark.read.parquet(f"{out}/q")
    ids = t.select("id").union(q.select("id"))
    assert ids.distinct().count() == ids.count() == v.distinct().count()
    assert ids.agg(F.min("id")).first()[0] >= 1
    rest = [c for c in sales.VENTAS_COLUMNS if c != "id"]
    assert rows_of(t.select(*rest).union(q.select(*rest))) == rows_of(v.distinct().select(*rest))


def test_retention_leaves_whole_later_years(spark, sf001):
    v, out = read_table(spark, sf001, "ventas"), run_dir(spark, "test_retention")
    sales.load_partitioned_sales(v, f"{out}/ventas_particionada", f"{out}/q")
    dropped = sales.drop_expired_years(spark, out, dt.date(2025, 3, 31), 24)
    assert sorted(r.anio for r in dropped.collect()) == [2020, 2021, 2022]
    left = spark.read.parquet(f"{out}/ventas_particionada").select(*sales.VENTAS_COLUMNS)
    assert rows_of(left) == rows_of(v.distinct().filter("year(fecha_venta) in (2023, 2024)"))


def test_average_is_rounded_once(spark):
    """Made-up amounts whose average lies just under half a cent, over more than a million rows, and odd cases."""
    from decimal import Decimal

    from cuadra.functions.money import average_money
    rows = spark.range(4_000_000).select(F.when(F.col("id") < 1_999_999, 0.01).otherwise(0).cast("decimal(12,2)").alias("t"))
    assert rows.agg(average_money("t")).first()[0] == 0
    for amounts, average in ((["0.01", "0.00"], "0.01"), (["-0.01", "0.00"], "-0.01"), (["1.00", "1.01", "1.01"], "1.01"), ([None, "5.00"], "5.00")):
        some = spark.createDataFrame([(a and Decimal(a),) for a in amounts], "t decimal(12,2)")
        assert some.agg(average_money("t")).first()[0] == Decimal(average)
    assert some.limit(0).agg(average_money("t")).first()[0] is None


def test_tasks_grow_with_the_sales(spark, sf0001, monkeypatch):
    """With at most 100 rows a task, sales are dealt out to as many tasks as that takes, and the report stays the same."""
    from cuadra.sources import tables
    ventas = tables.read_table(spark, sf0001, "ventas")
    before = rows_of(sales.customer_yearly_sales(ventas))
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    report = sales.customer_yearly_sales(ventas)
    assert f"{-(-ventas.count() // 100)}), REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    assert rows_of(report) == before
