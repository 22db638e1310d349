import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest

from cuadra.plans import saga
from cuadra.session import run_dir
from cuadra.sources.schemas import TABLES
from cuadra.sources.tables import read_table
from tests import serial_model
from tests.helpers import assert_same_as_sql

FOLDERS = ["sf0.01", "odd"]


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def rows(spark, b, name):
    return [r.asDict(recursive=True) for r in read_table(spark, b, name).distinct().collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_saga_transfers_match_serial_model(spark, folder):
    b = base(folder)
    acc, req = serial_model.load(spark, b)
    expected, book = serial_model.saga(acc, req)
    got = saga.run_saga_transfers(spark, b).collect()
    assert {r.txn_id: (r.estado, r.paso_actual) for r in got} == expected
    for r in got:
        assert re.fullmatch(r"SAGA-\d{8}-\d{6}-\d+", r.orden_id) and r.orden_id.endswith(f"-{r.seq}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_steps_and_events_follow_outcomes(spark, folder):
    b = base(folder)
    acc, req = serial_model.load(spark, b)
    expected, _ = serial_model.saga(acc, req)
    outcomes = {r.orden_id: r.estado for r in saga.run_saga_transfers(spark, b).collect()}
    steps = saga.run_saga_step_log(spark, b).collect()
    assert len(steps) == 3 * len(expected)
    for s in steps:
        assert s.estado == saga.STEP_STATES[outcomes[s.orden_id]][s.numero_paso - 1]
        assert s.nombre_paso == saga.STEP_NAMES[s.numero_paso - 1]
        assert s.fallido == (s.estado == "FALLIDO")
    events = saga.run_saga_event_trail(spark, b).collect()
    trail = {}
    for e in events:
        trail.setdefault(e.orden_id, {})[e.numero_evento] = e.tipo_evento
    for oid, est in outcomes.items():
        assert [trail[oid][i] for i in sorted(trail[oid])] == saga.EVENTS[est]
        assert sorted(trail[oid]) == list(range(1, len(saga.EVENTS[est]) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_compensate_matches_serial_model(spark, folder):
    b = base(folder)
    expected, _ = serial_model.compensate(rows(spark, b, "cuentas"), rows(spark, b, "saga_ordenes"),
                                          rows(spark, b, "saga_pasos"))
    got = {r.orden_id: (r.estado_nuevo, r.pasos_compensados) for r in saga.run_saga_compensate(spark, b).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_resume_matches_serial_model(spark, folder):
    b = base(folder)
    expected, _ = serial_model.resume(rows(spark, b, "cuentas"), rows(spark, b, "saga_ordenes"),
                                      rows(spark, b, "saga_pasos"))
    got = {r.orden_id: (r.estado_nuevo, r.paso_actual) for r in saga.run_saga_resume(spark, b).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_json(spark, folder):
    b = base(folder)
    src = {r["orden_id"]: r["datos"] for r in rows(spark, b, "saga_ordenes")}
    for r in saga.run_saga_payload_json(spark, b).collect():
        d = src[r.orden_id]
        if d is None:
            assert r.datos_json is None
            continue
        parsed = json.loads(r.datos_json)
        assert list(parsed) == ["cuenta_origen", "cuenta_destino", "monto", "db_destino"]
        assert parsed["cuenta_origen"] == d["cuenta_origen"] and parsed["db_destino"] == d["db_destino"]
        if d["monto"] is not None:
            assert re.search(r'"monto":-?\d+\.\d\d[,}]', r.datos_json)
        else:
            assert '"monto":null' in r.datos_json
        assert ": " not in r.datos_json.replace(json.dumps(d["cuenta_origen"] or ""), "")


def test_summary_and_audit_match_sql(spark, sf001, odd_dir):
    for b in (sf001, odd_dir):
        assert_same_as_sql(saga.run_saga_outcome_summary(spark, b), b, saga.SAGA_OUTCOME_SUMMARY_SQL)
        assert_same_as_sql(saga.run_saga_audit(spark, b), b, saga.SAGA_AUDIT_SQL)
        assert_same_as_sql(saga.run_saga_payload_json(spark, b), b, saga.SAGA_PAYLOAD_JSON_SQL)


def test_resume_of_odd_orders(spark):
    """Made-up orders: one does not name the destination's site, and its origin has no balance."""
    start = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([("S1", "T", "EN PROGRESO", ("N-1", "S-1", Decimal("5.00"), None), 2, start, None)], TABLES["saga_ordenes"])
    steps = spark.createDataFrame([(k, "S1", k, "paso", "PENDIENTE" if k == 3 else "EJECUTADO", None, None, start, None, None)
                                   for k in (1, 2, 3)], TABLES["saga_pasos"])
    cuentas = spark.createDataFrame([(1, "N-1", "A", None, "Norte", start, start, 3),
                                     (2, "S-1", "B", Decimal("9.00"), "Sur", start, start, 1)], TABLES["cuentas"])
    result, accounts, steps, events, _ = saga.saga_resume(orders, steps, cuentas, run_dir(spark, "test_resume"))
    assert [tuple(r) for r in result.collect()] == [("S1", "COMPENSADA", 3)]
    assert {r.numero_cuenta: (r.saldo, r.version) for r in accounts.collect()} == {"N-1": (None, 3), "S-1": (Decimal("4.00"), 1)}
    assert {r.numero_paso: (r.estado, r.timestamp_compensacion is not None) for r in steps.collect()} == {
        1: ("COMPENSADO", True), 2: ("COMPENSADO", True), 3: ("FALLIDO", False)}
    assert [(r.orden_id, r.tipo_evento) for r in events.collect()] == [("S1", "COMPENSACION_EJECUTADA")]
