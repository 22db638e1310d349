import os

import pytest

from cuadra.plans import coordinator, journal
from cuadra.session import run_dir
from cuadra.sources.tables import distinct_rows, read_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_control_table_and_a_rerun_that_moves_nothing(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cuentas, transferencias, log = read_tables(spark, base, "cuentas", "transferencias", "transacciones_log")
    out = run_dir(spark, "test_coordinator")
    control = {r.transaccion_id: r for r in coordinator.coordinator_day(cuentas, transferencias, log, out).collect()}
    legs = distinct_rows(log)
    decided = {r.transaccion_id: r for r in journal.decide_transactions(legs).collect()}
    opened = {r.transaccion_id: r.decision for r in journal.open_transactions(legs).collect()}
    requests = {r.txn_id for r in transferencias.filter("modo = '2PC'").select("txn_id").distinct().collect()} - decided.keys()
    assert opened and requests and control.keys() == decided.keys() | requests
    for k, d in decided.items():
        assert (control[k].votos_commit, control[k].votos_abort) == (d.votos_commit, d.votos_abort)
        assert control[k].estado_global == opened.get(k, d.estado_global)
    assert all((control[k].votos_commit == 2) == (control[k].estado_global == "CONFIRMADA")
               and control[k].votos_commit + control[k].votos_abort == 2 for k in requests)
    assert all(s == s.upper() for r in control.values() for s in r.participantes)

    written = lambda t, like: spark.read.schema(like.schema).parquet(f"{out}/{t}")
    ids = [r.id for r in written("transacciones_log", log).select("id").collect()]
    assert len(ids) == legs.count() + 2 * len(requests) and len(set(ids)) - len(requests) * 2 == legs.select("id").distinct().count()
    again = run_dir(spark, "test_coordinator")
    coordinator.coordinator_day(written("cuentas", cuentas), transferencias, written("transacciones_log", log), again)
    balances = lambda folder: {(r.sucursal, r.id): (r.saldo, r.version) for r in spark.read.parquet(f"{folder}/cuentas").collect()}
    assert balances(out) == balances(again)
