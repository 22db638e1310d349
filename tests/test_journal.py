import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadra.plans import journal
from cuadra.session import run_dir
from cuadra.sources.schemas import TABLES
from cuadra.sources.tables import read_table
from tests.helpers import assert_same_as_sql, rows_of

CASES = [
    ("run_decide_transactions", "DECIDE_TRANSACTIONS_SQL"),
    ("run_commit_legs", "COMMIT_LEGS_SQL"),
    ("run_abort_legs", "ABORT_LEGS_SQL"),
    ("run_recover_open_transactions", "RECOVER_OPEN_TRANSACTIONS_SQL"),
    ("run_reconcile_sites", "RECONCILE_SITES_SQL"),
    ("run_unbalanced_transactions", "UNBALANCED_TRANSACTIONS_SQL"),
    ("run_transaction_audit", "TRANSACTION_AUDIT_SQL"),
    ("run_newest_legs", "NEWEST_LEGS_SQL"),
    ("run_account_statement", "ACCOUNT_STATEMENT_SQL"),
    ("run_site_balance_totals", "SITE_BALANCE_TOTALS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(journal, job)(spark, sf001), sf001, getattr(journal, sql))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(getattr(journal, job)(spark, odd_dir), odd_dir, getattr(journal, sql))


def test_commit_rerun_moves_nothing(spark, sf001):
    legs = journal.journal_legs(read_table(spark, sf001, "transacciones_log"))
    cuentas = read_table(spark, sf001, "cuentas")
    out = run_dir(spark, "test_commit_rerun")
    decisions = journal.decide_transactions(legs)
    changes = journal.commit_legs(legs, cuentas, decisions)
    assert changes.count() > 0
    journal.apply_account_changes(cuentas, changes).write.parquet(f"{out}/c")
    journal.close_legs(legs, decisions.filter(F.col("estado_global") == "CONFIRMADA"), cuentas).write.parquet(f"{out}/l")
    again = journal.commit_legs(spark.read.parquet(f"{out}/l"), spark.read.parquet(f"{out}/c"))
    assert again.count() == 0


def test_recover_leaves_nothing_open(spark, sf001):
    legs = journal.journal_legs(read_table(spark, sf001, "transacciones_log"))
    cuentas = read_table(spark, sf001, "cuentas")
    opened, new_accounts, closed, control = journal.recover_open_transactions(legs, cuentas)
    assert opened.count() > 0
    out = run_dir(spark, "test_recover")
    closed.write.parquet(f"{out}/l")
    assert journal.open_transactions(spark.read.parquet(f"{out}/l")).count() == 0
    before = journal.site_balance_totals(cuentas).agg(F.sum("saldo_total")).first()[0]
    after = journal.site_balance_totals(new_accounts).agg(F.sum("saldo_total")).first()[0]
    committed = opened.filter(F.col("decision") == "CONFIRMADA").join(legs, "transaccion_id")
    net = committed.agg(F.sum(F.when(F.col("tipo_operacion") == "DEBITO", -F.col("monto")).otherwise(F.col("monto")))).first()[0]
    assert after - before == (net or 0) or committed.count() == 0


def test_recovery_of_odd_legs(spark):
    """Made-up legs: one account is unknown, and one has only legs without an amount."""
    start = dt.datetime(2025, 1, 1)
    legs = spark.createDataFrame(
        [(1, "T1", "Norte", 1, "DEBITO", None, "PREPARED", start, None, None, None),
         (2, "T1", "Sur", 9, "CREDITO", Decimal("5.00"), "PREPARED", start, None, None, None)], TABLES["transacciones_log"])
    cuentas = spark.createDataFrame([(1, "N-1", "A", Decimal("10.00"), "Norte", start, start, 3)], TABLES["cuentas"])
    _, accounts, closed, control = journal.recover_open_transactions(legs, cuentas)
    assert [(r.saldo, r.version) for r in accounts.collect()] == [(Decimal("10.00"), 4)]
    assert {r.id: r.estado for r in closed.collect()} == {1: "COMMITTED", 2: "ABORTED"}
    row = control.first()
    assert (row.estado_global, row.participantes, row.votos_commit, row.votos_abort) == ("CONFIRMADA", ["Norte", "Sur"], 2, 0)
