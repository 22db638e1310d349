import os
import random
import time

import pytest

from cuadra.sources.schemas import TRANSACCIONES_LOG
from cuadra.sources.tables import read_table
from cuadra.streaming import decisions
from tests.helpers import assert_same_as_sql, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_journal(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_as_sql(decisions.run_stream_decide_transactions(spark, base), base, decisions.STREAM_DECIDE_TRANSACTIONS_SQL)


def test_any_order_and_a_restart(spark, odd_dir, tmp_path):
    """Legs in any order, copies apart from each other and a stop in between: the same decisions as over the whole journal."""
    rows = [tuple(r) for r in read_table(spark, odd_dir, "transacciones_log").collect()]
    random.Random(4).shuffle(rows)
    feed, out, state = (str(tmp_path / x) for x in ("feed", "out", "state"))
    legs = lambda: spark.readStream.schema(TRANSACCIONES_LOG).option("maxFilesPerTrigger", 1).parquet(feed)
    for part in (rows[:len(rows) // 2], rows[len(rows) // 2:] + rows[:50]):
        spark.createDataFrame(part, TRANSACCIONES_LOG).repartition(2).write.mode("append").parquet(feed)
        query = decisions.decide_stream(legs(), out, state, 500, "1 second")
        decisions.wait_idle(query)
        if len(part) == len(rows) // 2:
            query.stop()
    decisions.finish(query, 500)
    _, expected = sql_rows(odd_dir, decisions.STREAM_DECIDE_TRANSACTIONS_SQL)
    assert rows_of(decisions.latest_decisions(spark, out)) == expected


def test_time_runs_out_without_another_leg(spark, sf0001, tmp_path):
    """Full votes are decided at once; a lone debit is aborted by its timer, and its credit, though late, turns that over."""
    leg = lambda k, txn, kind, state: (k, txn, "Norte", 1, kind, None, state, read_at, None, None, None)
    read_at = read_table(spark, sf0001, "transacciones_log").first().timestamp_inicio
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    add = lambda *legs: spark.createDataFrame(list(legs), TRANSACCIONES_LOG).coalesce(1).write.mode("append").parquet(feed)
    status = lambda: {r.transaccion_id: (r.estado_global, r.motivo) for r in decisions.latest_decisions(spark, out).collect()}
    add(leg(1, "a", "DEBITO", "PREPARED"), leg(2, "a", "CREDITO", "COMMITTED"), leg(3, "b", "DEBITO", "PREPARED"), leg(5, "c", "DEBITO", "ABORTED"))
    query = decisions.decide_stream(spark.readStream.schema(TRANSACCIONES_LOG).parquet(feed), out, str(tmp_path / "state"), 8000, "1 second")
    decisions.wait_idle(query)
    assert status() == {"a": ("CONFIRMADA", None), "c": ("ABORTADA", "voto_abort")}
    end = time.time() + 60
    while "b" not in status() and time.time() < end:
        time.sleep(1)
    assert status()["b"] == ("ABORTADA", "tiempo_agotado")
    add(leg(4, "b", "CREDITO", "PREPARED"))
    decisions.wait_idle(query)
    query.stop()
    assert status()["b"] == ("CONFIRMADA", None)
