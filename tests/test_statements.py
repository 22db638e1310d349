from pyspark.sql import functions as F

from cuadra.plans import statements
from cuadra.sources.tables import read_table
from tests.helpers import assert_same_as_sql


def test_history_matches_sql(spark, sf001):
    assert_same_as_sql(statements.run_account_balance_history(spark, sf001), sf001, statements.ACCOUNT_BALANCE_HISTORY_SQL)


def test_history_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same_as_sql(statements.run_account_balance_history(spark, odd_dir), odd_dir, statements.ACCOUNT_BALANCE_HISTORY_SQL)


def test_last_balance_is_the_accounts(spark, sf0001):
    found = statements.run_account_balance_history(spark, sf0001)
    last = found.groupBy("numero_cuenta").agg(F.max_by("saldo_despues", "posicion").alias("ultimo"))
    both = last.join(read_table(spark, sf0001, "cuentas"), "numero_cuenta")
    assert both.count() > 0 and both.filter("ultimo <> saldo").isEmpty()
