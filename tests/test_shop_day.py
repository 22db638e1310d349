import datetime as dt
import os
from decimal import Decimal

import pytest

from cuadra.operators import commits
from cuadra.plans import loads, shop_day
from cuadra.sources.schemas import CLIENTES, DETALLE_PEDIDOS, PEDIDOS, PRODUCTOS
from cuadra.sources.tables import read_table
from tests import serial_model
from tests.helpers import rows_of, sql_rows, written_plans
from tests.test_loads import stopped_after, store_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_serial_model(spark, folder):
    """Stock goes to the waiting orders that are in the table after the load, one order at a time."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = lambda name: [r.asDict() for r in read_table(spark, base, name).distinct().collect()]
    moment = dt.datetime(2025, 3, 1)
    _, outcomes = sql_rows(base, loads.APPEND_ORDER_BATCH_SQL)
    rejected = {r[0] for r in outcomes if r[3] not in (None, "ya_cargado")}
    orders = [o for o in rows("pedidos") if o["cargado_en"] < moment or o["pedido_id"] not in rejected]
    lines, products = rows("detalle_pedidos"), rows("productos")
    confirmed, stock = serial_model.fulfil(products, orders, lines)
    sold = {}
    for d in lines:
        if confirmed.get(d["pedido_id"], (False,))[0]:
            sold.setdefault(d["producto_id"], []).append((d["pedido_id"], d["cantidad"]))
    expected = {(p["producto_id"], p["stock"], len({o for o, _ in sold.get(p["producto_id"], ())}), sum(n for _, n in sold.get(p["producto_id"], ())),
                 stock[p["producto_id"]]) for p in products}
    assert set(rows_of(shop_day.run_shop_day(spark, base))) == expected


def test_a_stopped_day_can_be_repeated(spark, tmp_path, monkeypatch):
    """Made-up orders: wherever the day stops, readers see the tables of before, and repeating it takes stock once."""
    t = dt.datetime(2025, 4, 1)
    order = lambda k, state: (k, 1, t.date(), None, state, t)
    products = spark.createDataFrame([(1, "A", "x", Decimal("2.00"), 10, True), (2, "B", "x", Decimal("1.00"), None, True)], PRODUCTOS)
    customers = spark.createDataFrame([(1, "N", "e", "Lima", t.date(), True, t)], CLIENTES)
    before = spark.createDataFrame([order(1, "Procesando")], PEDIDOS)
    before_lines = spark.createDataFrame([(1, 1, 1, 4, Decimal("2.00"))], DETALLE_PEDIDOS)
    batch = spark.createDataFrame([order(1, "Procesando"), order(2, "procesando "), order(3, "Procesando"), order(4, "Enviado")], PEDIDOS)
    lines = spark.createDataFrame([(1, 1, 1, 4, Decimal("2.00")), (2, 2, 1, 5, Decimal("2.00")), (3, 3, 9, 1, Decimal("2.00"))], DETALLE_PEDIDOS)
    tables = {"productos": PRODUCTOS, "pedidos": PEDIDOS, "detalle_pedidos": DETALLE_PEDIDOS}
    ends = []
    for writes in (1, 9, 13, 99):
        store = str(tmp_path / str(writes))
        commits.write_tables(spark, store, "before", {"productos": products, "pedidos": before, "detalle_pedidos": before_lines})
        start = store_rows(spark, store, tables)
        job = lambda: shop_day.shop_day(customers, batch, lines, store, "day")
        if stopped_after(monkeypatch, writes, job):
            assert store_rows(spark, store, tables) == start
        assert set(rows_of(job())) == {(1, 10, 2, 9, 1), (2, None, 0, 0, None)}
        after = store_rows(spark, store, tables)
        assert {(r[0], r[4]) for r in after["productos"]} == {(1, 1), (2, None)} and {r[0] for r in after["pedidos"]} == {1, 2, 4}
        assert sum(after["detalle_pedidos"].values()) == 2
        ends.append(after)
    assert all(e == ends[0] for e in ends)


def test_no_table_goes_through_the_driver(spark, sf0001, monkeypatch):
    plans = written_plans(monkeypatch, lambda: shop_day.run_shop_day(spark, sf0001))
    assert len(plans) > 12 and not [p for p in plans if "BroadcastExchange" in p]
