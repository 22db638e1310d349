from collections import Counter

import pytest
from pyspark.sql import functions as F

from cuadra.plans import loads
from tests.helpers import assert_same_as_sql, rows_of

CASES = [
    ("run_retail_load_validate", "RETAIL_LOAD_VALIDATE_SQL"),
    ("run_ledger_load_validate", "LEDGER_LOAD_VALIDATE_SQL"),
    ("run_table_row_counts", "TABLE_ROW_COUNTS_SQL"),
    ("run_customer_change_counts", "CUSTOMER_CHANGE_COUNTS_SQL"),
    ("run_active_customer_extract", "ACTIVE_CUSTOMER_EXTRACT_SQL"),
    ("run_append_order_batch", "APPEND_ORDER_BATCH_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(loads, job)(spark, sf001), sf001, getattr(loads, sql))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(getattr(loads, job)(spark, odd_dir), odd_dir, getattr(loads, sql))


def test_column_profile(spark, sf001):
    from tests.helpers import duck
    prof = {(r.table_name, r.column_name): r for r in loads.run_column_profile(spark, sf001).collect()}
    con = duck(sf001)
    for t in loads.PROFILED:
        cols = [c[0] for c in con.execute(f"DESCRIBE {t}").fetchall()]
        for c in cols:
            n, nulls, dist = con.execute(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {t}").fetchone()
            r = prof[(t, c)]
            assert (r.filas, r.nulos, r.distintos) == (n, nulls, dist), (t, c)
            lo, hi = con.execute(f"SELECT min({c}), max({c}) FROM {t}").fetchone()
            if isinstance(lo, (int, float)) and not isinstance(lo, bool):
                assert float(r.minimo) == float(lo) and float(r.maximo) == float(hi)
            elif isinstance(lo, str):
                assert (r.minimo, r.maximo) == (lo, hi)


def test_append_batch_ids(spark, sf001):
    got = loads.run_append_customer_batch(spark, sf001)
    from cuadra.sources.tables import current_customers, read_table
    import datetime as dt
    cur = current_customers(read_table(spark, sf001, "clientes"))
    top = cur.filter(F.col("fecha_registro") < F.lit(dt.date(2025, 3, 1))).agg(F.max("cliente_id")).first()[0]
    batch = cur.filter(F.col("fecha_registro") >= F.lit(dt.date(2025, 3, 1)))
    rows = got.collect()
    assert len(rows) == batch.count() > 0
    assert len({r.cliente_id for r in rows}) == len(rows) and min(r.cliente_id for r in rows) > top
    assert all(r.activo is True for r in rows)
    when = {r.cliente_id: r.actualizado_en for r in batch.collect()}
    ordered = sorted(rows, key=lambda r: (when[r.origen_id], r.origen_id))
    assert [r.cliente_id for r in ordered] == sorted(r.cliente_id for r in rows)
    src = {r.cliente_id: (r.nombre, r.email, r.ciudad, r.fecha_registro) for r in batch.collect()}
    assert all(src[r.origen_id] == (r.nombre, r.email, r.ciudad, r.fecha_registro) for r in rows)


class Stop(Exception):
    """Stands for a job that is stopped between two writes."""


def stopped_after(monkeypatch, writes, job):
    """Run ``job`` with an error in place of every write after the first ``writes``; whether it was stopped."""
    from pyspark.sql import DataFrameWriter
    done, parquet = [], DataFrameWriter.parquet

    def write(self, path, *args, **kwargs):
        if len(done) == writes:
            raise Stop(path)
        done.append(path)
        parquet(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", write)
        try:
            job()
        except Stop:
            return True
    return False


def store_rows(spark, store, tables):
    from cuadra.operators import commits
    return {name: rows_of(commits.read_table(spark, store, name, schema)) for name, schema in tables.items()}


def test_order_batch_loads_once_and_whole(spark, sf0001, tmp_path, monkeypatch):
    """Stopped after any write and repeated, a batch leaves the same rows; the same orders in another batch are there already."""
    from pyspark.sql import types as T
    from cuadra.sources.schemas import DETALLE_PEDIDOS, PEDIDOS
    from cuadra.sources.tables import distinct_rows, read_tables
    clientes, productos, pedidos, detalle = read_tables(spark, sf0001, "clientes", "productos", "pedidos", "detalle_pedidos")
    orders, lines = distinct_rows(pedidos), distinct_rows(detalle)
    reason = T.StructField("motivo", T.StringType())
    tables = {"pedidos": PEDIDOS, "detalle_pedidos": DETALLE_PEDIDOS, "pedidos_rechazados": T.StructType([*PEDIDOS, reason]),
              "detalle_rechazado": T.StructType([*DETALLE_PEDIDOS, reason]), "lotes": loads.OUTCOME}
    whole = str(tmp_path / "whole")
    first = loads.load_order_batch(orders, lines, clientes, productos, whole, "a").collect()
    expected = store_rows(spark, whole, tables)
    assert len(first) == orders.count() and sum(expected["pedidos"].values()) == sum(r.cargado for r in first) > 0
    assert sum(expected["detalle_pedidos"].values()) == sum(r.lineas for r in first if r.cargado)
    assert sum(expected["pedidos_rechazados"].values()) == sum(not r.cargado for r in first) > 0
    assert not any(r.cargado for r in loads.load_order_batch(orders, lines, clientes, productos, whole, "b").collect())
    for writes in range(7):
        store = str(tmp_path / f"after-{writes}")
        job = lambda: loads.load_order_batch(orders, lines, clientes, productos, store, "a")
        assert stopped_after(monkeypatch, writes, job)
        assert not any(store_rows(spark, store, tables).values())
        assert rows_of(job()) == Counter(tuple(r) for r in first) and store_rows(spark, store, tables) == expected
    assert not stopped_after(monkeypatch, 7, lambda: loads.load_order_batch(orders, lines, clientes, productos, str(tmp_path / "last"), "a"))


def test_profile_holds_no_row_more_than_once(spark, sf0001):
    """Several distinct counts in one step would multiply the rows by the columns."""
    from cuadra.sources.tables import read_table
    plan = loads.column_profile({"pedidos": read_table(spark, sf0001, "pedidos")})._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
