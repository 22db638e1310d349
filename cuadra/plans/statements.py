"""Account statements: every money movement with the balance after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.money import signed_amount
from cuadra.session import run_dir
from cuadra.sources.tables import distinct_rows, read_tables

D15 = T.DecimalType(15, 2)
D38 = T.DecimalType(38, 2)


def leg_movements(cuentas: DataFrame, transacciones_log: DataFrame) -> DataFrame:
    """Committed journal legs as movements of their accounts."""
    accounts = cuentas.select("numero_cuenta", "sucursal", F.col("id").alias("cuenta_id"))
    legs = distinct_rows(transacciones_log.filter(F.col("estado") == "COMMITTED"))
    return legs.join(accounts, ["sucursal", "cuenta_id"]).select(
        "numero_cuenta", F.col("id").cast("string").alias("movimiento"), F.col("timestamp_final").alias("momento"),
        signed_amount("tipo_operacion", "monto").cast(D15).alias("importe"))


def saga_movements(saga_ordenes: DataFrame, saga_pasos: DataFrame) -> DataFrame:
    """Credits (step 2) and final debits (step 3) of sagas that took effect.

    A completed order counts even without step rows; its end is then the
    movement's time.
    """
    steps = saga_pasos.filter(F.col("numero_paso").isin(2, 3)).groupBy("orden_id", F.col("numero_paso").alias("paso")).agg(
        F.min("timestamp_ejecucion").alias("_hora"), F.bool_or(F.col("estado") == "EJECUTADO").alias("_ejecutado"))
    sides = F.explode(F.array(
        F.struct(F.lit(2).alias("paso"), F.col("datos.cuenta_destino").alias("numero_cuenta"), F.col("datos.monto").alias("importe")),
        F.struct(F.lit(3).alias("paso"), F.col("datos.cuenta_origen").alias("numero_cuenta"), (-F.col("datos.monto")).alias("importe"))))
    orders = distinct_rows(saga_ordenes).select("orden_id", "estado", "timestamp_final", sides.alias("_m")).select(
        "orden_id", "estado", "timestamp_final", "_m.*")
    counted = (F.col("estado") == "COMPLETADA") | F.coalesce(F.col("_ejecutado"), F.lit(False))
    return orders.join(steps, ["orden_id", "paso"], "left").filter(counted).select(
        "numero_cuenta", F.concat_ws("/", "orden_id", F.col("paso").cast("string")).alias("movimiento"),
        F.coalesce("_hora", "timestamp_final").alias("momento"), F.col("importe").cast(D15).alias("importe"))


def balances_after(movements: DataFrame, cuentas: DataFrame) -> DataFrame:
    """Number each account's movements in order of time and give the balance after each.

    ``saldo`` already holds every movement, so the last balance equals it.
    Movements are numbered and summed within an account's day; the totals of
    the days before are added from one row per account and day.  A very busy
    account is spread over its days.
    """
    dated = movements.withColumn("_dia", F.coalesce(F.to_date("momento"), F.lit("0001-01-01").cast("date")))
    days = dated.groupBy("numero_cuenta", "_dia").agg(F.sum("importe").cast(D38).alias("_suma"), F.count(F.lit(1)).alias("_n"))
    account = Window.partitionBy("numero_cuenta")
    before = account.orderBy("_dia").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("numero_cuenta", "_dia", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_antes"),
                       F.coalesce(F.sum("_suma").over(before), F.lit(0)).cast(D38).alias("_antes"),
                       F.sum("_suma").over(account).cast(D38).alias("_total"))
    opening = days.join(cuentas.select("numero_cuenta", "saldo"), "numero_cuenta").select(
        "numero_cuenta", "_dia", "_n_antes", (F.col("saldo") - F.col("_total") + F.col("_antes")).cast(D38).alias("_apertura"))
    day = Window.partitionBy("numero_cuenta", "_dia").orderBy(F.col("momento").asc_nulls_first(), "movimiento")
    inside = dated.withColumn("_lugar", F.row_number().over(day)).withColumn(
        "_hasta", F.sum("importe").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return inside.join(opening, ["numero_cuenta", "_dia"]).select(
        "numero_cuenta", (F.col("_n_antes") + F.col("_lugar")).cast("int").alias("posicion"), "movimiento", "momento", "importe",
        (F.col("_apertura") + F.col("_hasta")).cast(D38).alias("saldo_despues"))


def account_balance_history(cuentas: DataFrame, transacciones_log: DataFrame, saga_ordenes: DataFrame, saga_pasos: DataFrame,
                            workdir: str) -> DataFrame:
    """Statement of every account over journal legs and sagas; unknown accounts and null amounts are left out."""
    known = distinct_rows(cuentas).filter(F.col("saldo").isNotNull())
    sagas = saga_movements(saga_ordenes, saga_pasos).join(known.select("numero_cuenta"), "numero_cuenta", "left_semi")
    moved = leg_movements(known, transacciones_log).unionByName(sagas).filter(F.col("importe").isNotNull())
    moved.write.parquet(f"{workdir}/movimientos")
    return balances_after(cuentas.sparkSession.read.parquet(f"{workdir}/movimientos"), known)


ACCOUNT_BALANCE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM cuentas WHERE saldo IS NOT NULL),
p AS (SELECT orden_id, numero_paso AS paso, min(timestamp_ejecucion) AS hora, bool_or(estado = 'EJECUTADO') AS hecho
      FROM saga_pasos GROUP BY 1, 2),
o AS (SELECT DISTINCT orden_id, estado, timestamp_final, 2 AS paso, datos.cuenta_destino AS cuenta, datos.monto AS importe
      FROM saga_ordenes
      UNION ALL SELECT DISTINCT orden_id, estado, timestamp_final, 3, datos.cuenta_origen, -datos.monto FROM saga_ordenes),
m AS (
  SELECT c.numero_cuenta, CAST(l.id AS VARCHAR) AS movimiento, l.timestamp_final AS momento,
         CASE WHEN l.tipo_operacion = 'DEBITO' THEN -l.monto ELSE l.monto END AS importe, c.saldo
  FROM (SELECT DISTINCT * FROM transacciones_log) l JOIN c ON c.sucursal = l.sucursal AND c.id = l.cuenta_id
  WHERE l.estado = 'COMMITTED'
  UNION ALL
  SELECT c.numero_cuenta, o.orden_id || '/' || o.paso, coalesce(p.hora, o.timestamp_final), o.importe, c.saldo
  FROM o JOIN c ON c.numero_cuenta = o.cuenta LEFT JOIN p ON p.orden_id = o.orden_id AND p.paso = o.paso
  WHERE o.estado = 'COMPLETADA' OR coalesce(p.hecho, false)
)
SELECT numero_cuenta, CAST(row_number() OVER w AS INTEGER) AS posicion, movimiento, momento,
       CAST(importe AS DECIMAL(15,2)) AS importe,
       CAST(saldo - sum(importe) OVER (PARTITION BY numero_cuenta) + sum(importe) OVER (w ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(38,2)) AS saldo_despues
FROM m WHERE importe IS NOT NULL
WINDOW w AS (PARTITION BY numero_cuenta ORDER BY momento NULLS FIRST, movimiento)
"""


def run_account_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = read_tables(spark, base_dir, "cuentas", "transacciones_log", "saga_ordenes", "saga_pasos")
    return account_balance_history(*tables, run_dir(spark, "account_balance_history"))
