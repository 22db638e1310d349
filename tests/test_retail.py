import pytest

from cuadra.plans import retail
from tests.helpers import assert_same_as_sql

CASES = [
    ("run_top_products_city_month", "TOP_PRODUCTS_CITY_MONTH_SQL"),
    ("run_orders_per_customer", "ORDERS_PER_CUSTOMER_SQL"),
    ("run_active_customers", "ACTIVE_CUSTOMERS_SQL"),
    ("run_order_line_report", "ORDER_LINE_REPORT_SQL"),
    ("run_order_line_enriched", "ORDER_LINE_ENRICHED_SQL"),
    ("run_customers_per_city", "CUSTOMERS_PER_CITY_SQL"),
    ("run_big_order_customers", "BIG_ORDER_CUSTOMERS_SQL"),
    ("run_customer_spend_ranking", "CUSTOMER_SPEND_RANKING_SQL"),
    ("run_monthly_revenue_by_category", "MONTHLY_REVENUE_BY_CATEGORY_SQL"),
    ("run_customer_lifetime_summary", "CUSTOMER_LIFETIME_SUMMARY_SQL"),
    ("run_newest_orders_per_customer", "NEWEST_ORDERS_PER_CUSTOMER_SQL"),
    ("run_order_totals_from_lines", "ORDER_TOTALS_FROM_LINES_SQL"),
    ("run_order_status_summary", "ORDER_STATUS_SUMMARY_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(retail, job)(spark, sf001), sf001, getattr(retail, sql))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(getattr(retail, job)(spark, odd_dir), odd_dir, getattr(retail, sql))


def test_approx_distinct_within_bounds(spark, sf001, odd_dir):
    from tests.helpers import duck
    for base in (sf001, odd_dir):
        exact = {}
        sql = retail.TOP_PRODUCTS_CITY_MONTH_SQL.split("g AS (")[0] + """x AS (SELECT 1)
        SELECT lower(trim(c.ciudad)), CAST(date_trunc('month', o.fecha_pedido) AS DATE), count(DISTINCT o.pedido_id),
               count(DISTINCT o.cliente_id)
        FROM o JOIN cur c ON o.cliente_id = c.cliente_id
        WHERE o.fecha_pedido >= DATE '2024-01-01' AND lower(trim(o.estado)) = 'completado' GROUP BY 1, 2"""
        for city, mes, n, k in duck(base).execute(sql).fetchall():
            exact[(city, mes)] = (n, k)
        got = {(r.ciudad, r.mes): (r.pedidos, r.clientes_aprox)
               for r in retail.run_approx_unique_customers_city_month(spark, base).collect()}
        assert set(got) == set(exact)
        for key, (n, k) in exact.items():
            gn, gk = got[key]
            assert gn == n
            assert (gk == k) if k <= 10 else abs(gk - k) <= 0.05 * k


@pytest.mark.parametrize("hint", retail.JOIN_HINTS)
def test_join_strategies_agree(spark, sf0001, hint):
    from cuadra.sources.tables import read_tables
    from tests.helpers import rows_of
    tables = read_tables(spark, sf0001, "clientes", "pedidos", "detalle_pedidos", "productos")
    hinted = retail.order_line_enriched(*tables, join_hint=hint)
    assert rows_of(hinted) == rows_of(retail.order_line_enriched(*tables))
    plan = hinted._jdf.queryExecution().executedPlan().toString()
    expected = {"broadcast": "BroadcastHashJoin", "shuffle_hash": "ShuffledHashJoin", "merge": "SortMergeJoin",
                "shuffle_replicate_nl": "CartesianProduct"}[hint]
    assert expected in plan or hint == "shuffle_replicate_nl"


def test_multi_site_read(spark, sf001):
    from pyspark.sql import functions as F
    from cuadra.session import run_dir
    from cuadra.sources.tables import multi_site_read, read_table
    cuentas = read_table(spark, sf001, "cuentas")
    out = run_dir(spark, "test_sites")
    sites = {}
    for site in ("Norte", "Centro", "Sur"):
        cuentas.filter(F.col("sucursal") == site).drop("sucursal").write.parquet(f"{out}/{site}")
        sites[site] = spark.read.parquet(f"{out}/{site}")
    joined = multi_site_read(sites).select(*cuentas.columns)
    from tests.helpers import rows_of
    assert rows_of(joined) == rows_of(cuentas)


def test_in_and_exists_forms_agree(spark, sf001):
    from cuadra.sources.tables import read_tables
    from tests.helpers import rows_of
    clientes, pedidos = read_tables(spark, sf001, "clientes", "pedidos")
    exists = retail.big_order_customers_exists(clientes, pedidos)
    assert rows_of(exists) == rows_of(retail.big_order_customers(clientes, pedidos))
    assert "LeftSemi" in exists._jdf.queryExecution().executedPlan().toString()


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    """Made-up distinct values keep distinct ranks when Spark computes every exchange anew."""
    from cuadra.operators.ranking import global_rank, number_rows
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(300_000).selectExpr("xxhash64(id) AS v")
        for ranked in (global_rank(df, "v", "r"), number_rows(df, ["v"], "r")):
            assert ranked.select("r").distinct().count() == 300_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
