import os
from decimal import Decimal

import pytest

from cuadra.plans import fulfilment
from cuadra.session import run_dir
from cuadra.sources.schemas import DETALLE_PEDIDOS, PEDIDOS, PRODUCTOS
from cuadra.sources.tables import read_table
from tests import serial_model
from tests.helpers import written_plans


def rows(spark, b, name):
    return [r.asDict() for r in read_table(spark, b, name).distinct().collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_serial_model(spark, folder):
    b = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected, stock = serial_model.fulfil(rows(spark, b, "productos"), rows(spark, b, "pedidos"),
                                          rows(spark, b, "detalle_pedidos"))
    out = run_dir(spark, "test_fulfil")
    result, products, _, _, _ = fulfilment.fulfil_orders(read_table(spark, b, "productos"),
                                                         read_table(spark, b, "pedidos"),
                                                         read_table(spark, b, "detalle_pedidos"), out)
    got = {r.pedido_id: (r.confirmado, r.total) for r in result.collect()}
    assert got == expected
    assert {r.producto_id: r.stock for r in products.collect()} == stock


def test_one_short_line_rejects_the_order(spark):
    import datetime as dt
    t = dt.datetime(2025, 4, 1)
    prods = spark.createDataFrame([(1, "A", "x", Decimal("2500.00"), 15, True), (2, "B", "x", Decimal("45.00"), 50, True),
                                   (3, "C", "x", Decimal("180.00"), 1, True)], PRODUCTOS)
    orders = spark.createDataFrame([(10, 1, dt.date(2025, 4, 1), None, "PROCESANDO", t),
                                    (11, 1, dt.date(2025, 4, 1), None, " procesando", t),
                                    (12, 1, dt.date(2025, 4, 1), None, "Procesando", t)], PEDIDOS)
    lines = spark.createDataFrame([(1, 10, 1, 1, Decimal("2500.00")), (2, 10, 2, 2, Decimal("45.00")),
                                   (3, 10, 3, 1, Decimal("180.00")), (4, 11, 2, 5, Decimal("45.00")),
                                   (5, 11, 3, 1, Decimal("180.00")), (6, 12, 2, 3, Decimal("45.00"))], DETALLE_PEDIDOS)
    result, products, orders_out, _, _ = fulfilment.fulfil_orders(prods, orders, lines, run_dir(spark, "test_fulfil_small"))
    got = {r.pedido_id: (r.confirmado, r.total) for r in result.collect()}
    assert got == {10: (True, Decimal("2770.00")), 11: (False, None), 12: (True, Decimal("135.00"))}
    assert {r.producto_id: r.stock for r in products.collect()} == {1: 14, 2: 45, 3: 0}
    assert {r.pedido_id: r.estado for r in orders_out.collect()}[10] == "CONFIRMADO"


def test_written_order_snapshots_are_read_with_the_declared_schema(spark, sf0001):
    from cuadra.plans import retail
    fulfilment.run_fulfil_orders(spark, sf0001)
    out = run_dir(spark, "test_snapshots")
    orders, lines = (read_table(spark, sf0001, n) for n in ("pedidos", "detalle_pedidos"))
    totals = retail.order_totals_from_lines(orders, lines)
    retail.order_snapshot_with_line_totals(orders, totals).write.parquet(f"{out}/totals/pedidos.parquet")
    _, _, confirmed, _, _ = fulfilment.fulfil_orders(read_table(spark, sf0001, "productos"), orders, lines, out)
    confirmed.write.parquet(f"{out}/confirmed/pedidos.parquet")
    for name in ("totals", "confirmed"):
        assert read_table(spark, f"{out}/{name}", "pedidos").filter("total is not null").collect()


def test_no_table_goes_through_the_driver(spark, sf0001, monkeypatch):
    plans = written_plans(monkeypatch, lambda: fulfilment.run_fulfil_orders(spark, sf0001))
    assert len(plans) > 6 and not [p for p in plans if "BroadcastExchange" in p]
