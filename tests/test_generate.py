import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuadra.sources import generate
from cuadra.sources.tables import read_table
from tests.helpers import assert_same_as_sql, rows_of

CASES = [
    ("run_gen_customers", "GEN_CUSTOMERS_SQL"),
    ("run_gen_products", "GEN_PRODUCTS_SQL"),
    ("run_gen_orders", "GEN_ORDERS_SQL"),
    ("run_gen_order_lines", "GEN_ORDER_LINES_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(generate, job)(spark, sf001), sf001, getattr(generate, sql))


def test_sales_ranges_and_reproducible(spark, sf001):
    v = read_table(spark, sf001, "ventas")
    top = v.agg(F.max("id")).first()[0]
    a = generate.gen_sales(v, n=20_000, seed=7, partitions=3)
    b = generate.gen_sales(v, n=20_000, seed=7, partitions=11)
    assert rows_of(a) == rows_of(b)
    s = a.agg(F.min("id"), F.max("id"), F.count("*"), F.min("fecha_venta"), F.max("fecha_venta"),
              F.min("cliente_id"), F.max("cliente_id"), F.min("producto_id"), F.max("producto_id"),
              F.min("cantidad"), F.max("cantidad"), F.min("sucursal_id"), F.max("sucursal_id"),
              F.min("vendedor_id"), F.max("vendedor_id"), F.min("precio_unitario"), F.max("precio_unitario"),
              F.count_if(F.col("total") < F.col("precio_unitario")), F.count_if(F.col("total") > F.col("precio_unitario") * 11),
              F.count_if(F.col("total") != F.col("precio_unitario") * F.col("cantidad"))).first()
    assert (s[0], s[1], s[2]) == (top + 1, top + 20_000, 20_000)
    assert s[3] >= dt.date(2020, 1, 1) and s[4] <= dt.date(2024, 12, 31)
    assert s[5] >= 1 and s[6] <= 10_001 and s[7] >= 1 and s[8] <= 5_001 and (s[9], s[10]) == (1, 11)
    assert s[11] >= 1 and s[12] <= 51 and s[13] >= 1 and s[14] <= 201
    assert s[15] >= 10 and s[16] <= 1010 and s[17] == 0 and s[18] == 0 and s[19] > 0
    other = generate.gen_sales(v, n=20_000, seed=8)
    assert rows_of(other) != rows_of(a)
