"""The leg journal of cross-site transfers: decide, commit, abort, recover, reconcile, audit.

A transfer has a debit leg at one site and a credit leg at another.  All
sites sit in one journal DataFrame (``sucursal`` names the site) and one
account snapshot keyed by ``(sucursal, id)``.  Decisions are made once per
transaction and every output (balances, journal, control rows) is derived
from the same decisions, so they always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.money import money_sum, signed_amount
from cuadra.session import run_dir
from cuadra.sources.tables import distinct_rows, read_table

OPEN_STATES = ("PENDING", "PREPARED")
COMMIT_VOTES = ("PREPARED", "COMMITTED")
AS_OF = dt.datetime(2025, 4, 1, 0, 0, 0)


def journal_legs(transacciones_log: DataFrame) -> DataFrame:
    """Distinct journal rows: exact repeats count once."""
    return distinct_rows(transacciones_log)


def decide_transactions(legs: DataFrame) -> DataFrame:
    """Tally each transaction's votes over all sites: commit, abort or still waiting.

    ``CONFIRMADA`` needs a debit and a credit leg and a commit vote from
    every leg; otherwise one abort vote gives ``ABORTADA``; otherwise the
    transaction is still ``PREPARANDO``.
    """
    tally = legs.groupBy("transaccion_id").agg(
        F.count(F.lit(1)).alias("_legs"),
        F.count_if(F.col("estado").isin(*COMMIT_VOTES)).cast("int").alias("votos_commit"),
        F.count_if(F.col("estado") == "ABORTED").cast("int").alias("votos_abort"),
        F.bool_or(F.col("tipo_operacion") == "DEBITO").alias("_deb"),
        F.bool_or(F.col("tipo_operacion") == "CREDITO").alias("_cre"),
        F.sort_array(F.collect_set("sucursal")).alias("participantes"),
        F.min("timestamp_inicio").alias("timestamp_inicio"),
    )
    decided = F.when(
        F.coalesce(F.col("_deb"), F.lit(False)) & F.coalesce(F.col("_cre"), F.lit(False))
        & (F.col("votos_commit") == F.col("_legs")), F.lit("CONFIRMADA")
    ).when(F.col("votos_abort") >= 1, F.lit("ABORTADA")).otherwise(F.lit("PREPARANDO"))
    return tally.select("transaccion_id", "votos_commit", "votos_abort", decided.alias("estado_global"),
                        "participantes", "timestamp_inicio")


DECIDE_TRANSACTIONS_SQL = """
SELECT transaccion_id,
       CAST(count(*) FILTER (WHERE estado IN ('PREPARED', 'COMMITTED')) AS INTEGER) AS votos_commit,
       CAST(count(*) FILTER (WHERE estado = 'ABORTED') AS INTEGER) AS votos_abort,
       CASE WHEN coalesce(bool_or(tipo_operacion = 'DEBITO'), false) AND coalesce(bool_or(tipo_operacion = 'CREDITO'), false)
                 AND count(*) FILTER (WHERE estado IN ('PREPARED', 'COMMITTED')) = count(*) THEN 'CONFIRMADA'
            WHEN count(*) FILTER (WHERE estado = 'ABORTED') >= 1 THEN 'ABORTADA'
            ELSE 'PREPARANDO' END AS estado_global
FROM (SELECT DISTINCT * FROM transacciones_log) GROUP BY transaccion_id
"""


def control_rows(decisions: DataFrame, as_of: dt.datetime = AS_OF, coordinator: str = "coordinador") -> DataFrame:
    """One control row per transaction with its participants, votes and decision time."""
    return decisions.select(
        "transaccion_id", "estado_global", "participantes", "votos_commit", "votos_abort", "timestamp_inicio",
        F.when(F.col("estado_global") != "PREPARANDO", F.lit(as_of)).cast(T.TimestampNTZType()).alias("timestamp_decision"),
        F.lit(coordinator).alias("coordinador"))


def _applied_legs(legs: DataFrame, decisions: DataFrame, cuentas: DataFrame) -> DataFrame:
    commit = decisions.filter(F.col("estado_global") == "CONFIRMADA").select("transaccion_id")
    accounts = cuentas.filter(F.col("saldo").isNotNull()).select("sucursal", F.col("id").alias("cuenta_id"))
    return (legs.filter(F.col("estado") == "PREPARED")
            .join(commit, "transaccion_id", "left_semi")
            .join(accounts, ["sucursal", "cuenta_id"], "left_semi"))


def account_deltas(applied: DataFrame) -> DataFrame:
    """Signed sum and count of applied legs per account."""
    return applied.groupBy("sucursal", "cuenta_id").agg(
        F.sum(signed_amount("tipo_operacion", "monto")).alias("_delta"),
        F.count(F.lit(1)).alias("legs_aplicados"))


def commit_legs(legs: DataFrame, cuentas: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """New balance and version of every account with a prepared leg of a committed transaction.

    Only ``PREPARED`` legs move money, so a rerun over the journal this job
    writes (where they are ``COMMITTED``) changes nothing.
    """
    decisions = decide_transactions(legs) if decisions is None else decisions
    deltas = account_deltas(_applied_legs(legs, decisions, cuentas))
    acc = cuentas.select("sucursal", F.col("id").alias("cuenta_id"), "saldo", "version")
    return acc.join(deltas, ["sucursal", "cuenta_id"]).select(
        "sucursal", F.col("cuenta_id").alias("id"),
        (F.col("saldo") + F.coalesce(F.col("_delta"), F.lit(0))).cast(T.DecimalType(15, 2)).alias("saldo_nuevo"),
        (F.col("version") + F.col("legs_aplicados")).cast("int").alias("version_nueva"), "legs_aplicados")


def apply_account_changes(cuentas: DataFrame, changes: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The account snapshot with ``saldo_nuevo`` / ``version_nueva`` applied and the change stamped."""
    ch = changes.select("sucursal", "id", "saldo_nuevo", "version_nueva")
    j = cuentas.join(ch, ["sucursal", "id"], "left")
    touched = F.col("saldo_nuevo").isNotNull()
    return j.select(
        "id", "numero_cuenta", "titular",
        F.when(touched, F.col("saldo_nuevo")).otherwise(F.col("saldo")).alias("saldo"), "sucursal",
        "fecha_creacion",
        F.when(touched, F.lit(as_of).cast(T.TimestampNTZType())).otherwise(F.col("ultima_modificacion"))
        .alias("ultima_modificacion"),
        F.when(touched, F.col("version_nueva")).otherwise(F.col("version")).alias("version"))


COMMIT_LEGS_SQL = """
WITH l AS (SELECT DISTINCT * FROM transacciones_log),
d AS (
  SELECT transaccion_id FROM l GROUP BY transaccion_id
  HAVING coalesce(bool_or(tipo_operacion = 'DEBITO'), false) AND coalesce(bool_or(tipo_operacion = 'CREDITO'), false)
     AND count(*) FILTER (WHERE estado IN ('PREPARED', 'COMMITTED')) = count(*)
), a AS (
  SELECT l.sucursal, l.cuenta_id, sum(CASE WHEN l.tipo_operacion = 'DEBITO' THEN -l.monto ELSE l.monto END) AS delta,
         count(*) AS n
  FROM l JOIN d USING (transaccion_id) JOIN cuentas c ON c.sucursal = l.sucursal AND c.id = l.cuenta_id
  WHERE l.estado = 'PREPARED' AND c.saldo IS NOT NULL GROUP BY 1, 2
)
SELECT c.sucursal, c.id, CAST(c.saldo + coalesce(a.delta, 0) AS DECIMAL(15,2)) AS saldo_nuevo,
       CAST(c.version + a.n AS INTEGER) AS version_nueva, a.n AS legs_aplicados
FROM cuentas c JOIN a ON a.sucursal = c.sucursal AND a.cuenta_id = c.id
"""


def close_legs(legs: DataFrame, decisions: DataFrame, cuentas: DataFrame | None,
               as_of: dt.datetime = AS_OF, abort_unapplied: bool = False) -> DataFrame:
    """The journal after the decisions: applied legs ``COMMITTED``, open legs of failed ones ``ABORTED``.

    A prepared leg whose account is unknown or has no balance moves no money.
    It stays open, or is ``ABORTED`` with ``abort_unapplied``.  Without
    ``cuentas`` every account counts as known.
    """
    dec = decisions.select("transaccion_id", "estado_global")
    j = legs.join(dec, "transaccion_id", "left")
    if cuentas is not None:
        known = cuentas.filter(F.col("saldo").isNotNull()).select("sucursal", F.col("id").alias("cuenta_id"),
                                                                  F.lit(True).alias("_known"))
        j = j.join(known, ["sucursal", "cuenta_id"], "left")
    else:
        j = j.withColumn("_known", F.lit(True))
    commit = (F.col("estado") == "PREPARED") & (F.col("estado_global") == "CONFIRMADA") & F.col("_known").isNotNull()
    abort = F.col("estado").isin(*OPEN_STATES) & F.col("estado_global").isin("ABORTADA", "PREPARANDO")
    if abort_unapplied:
        abort = abort | ((F.col("estado") == "PREPARED") & (F.col("estado_global") == "CONFIRMADA") & F.col("_known").isNull())
    ts = F.lit(as_of).cast(T.TimestampNTZType())
    return j.select(
        *[c for c in legs.columns if c not in ("estado", "timestamp_final")],
        F.when(commit, F.lit("COMMITTED")).when(abort, F.lit("ABORTED")).otherwise(F.col("estado")).alias("estado"),
        F.when(commit | abort, ts).otherwise(F.col("timestamp_final")).alias("timestamp_final"),
    ).select(*legs.columns)


def abort_legs(legs: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """Open legs of transactions that cannot commit, turned ``ABORTED``; committed legs never change."""
    decisions = decide_transactions(legs) if decisions is None else decisions
    failing = decisions.filter(F.col("estado_global").isin("ABORTADA", "PREPARANDO")).select("transaccion_id")
    return (legs.filter(F.col("estado").isin(*OPEN_STATES)).join(failing, "transaccion_id", "left_semi")
            .select("id", "transaccion_id", F.col("estado").alias("estado_anterior"), F.lit("ABORTED").alias("estado")))


ABORT_LEGS_SQL = """
WITH l AS (SELECT DISTINCT * FROM transacciones_log),
d AS (
  SELECT transaccion_id FROM l GROUP BY transaccion_id
  HAVING NOT (coalesce(bool_or(tipo_operacion = 'DEBITO'), false) AND coalesce(bool_or(tipo_operacion = 'CREDITO'), false)
     AND count(*) FILTER (WHERE estado IN ('PREPARED', 'COMMITTED')) = count(*))
)
SELECT l.id, l.transaccion_id, l.estado AS estado_anterior, 'ABORTED' AS estado
FROM l JOIN d USING (transaccion_id) WHERE l.estado IN ('PENDING', 'PREPARED')
"""


def open_transactions(legs: DataFrame) -> DataFrame:
    """Transactions left open by a stop: some leg open, none committed or aborted, with their decision."""
    t = legs.groupBy("transaccion_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("estado").isin(*OPEN_STATES)).alias("_open"),
        F.count_if(F.col("estado").isin("COMMITTED", "ABORTED")).alias("_closed"),
        F.count_if(F.col("estado") == "PREPARED").alias("_prep"),
        F.bool_or(F.col("tipo_operacion") == "DEBITO").alias("_deb"),
        F.bool_or(F.col("tipo_operacion") == "CREDITO").alias("_cre"))
    t = t.filter((F.col("_open") >= 1) & (F.col("_closed") == 0))
    commit = (F.coalesce(F.col("_deb"), F.lit(False)) & F.coalesce(F.col("_cre"), F.lit(False))
              & (F.col("_prep") == F.col("legs")))
    return t.select("transaccion_id", F.when(commit, F.lit("CONFIRMADA")).otherwise(F.lit("ABORTADA")).alias("decision"),
                    "legs")


RECOVER_OPEN_TRANSACTIONS_SQL = """
SELECT transaccion_id,
       CASE WHEN coalesce(bool_or(tipo_operacion = 'DEBITO'), false) AND coalesce(bool_or(tipo_operacion = 'CREDITO'), false)
                 AND count(*) FILTER (WHERE estado = 'PREPARED') = count(*) THEN 'CONFIRMADA' ELSE 'ABORTADA' END
         AS decision,
       count(*) AS legs
FROM (SELECT DISTINCT * FROM transacciones_log) GROUP BY transaccion_id
HAVING count(*) FILTER (WHERE estado IN ('PENDING', 'PREPARED')) >= 1
   AND count(*) FILTER (WHERE estado IN ('COMMITTED', 'ABORTED')) = 0
"""


def recover_open_transactions(legs: DataFrame, cuentas: DataFrame, as_of: dt.datetime = AS_OF):
    """Decide every open transaction; returns (decisions, new accounts, closed journal, control rows)."""
    opened = open_transactions(legs)
    decisions = opened.select("transaccion_id", F.col("decision").alias("estado_global"))
    new_accounts = apply_account_changes(cuentas, commit_legs(legs, cuentas, decisions), as_of)
    journal = close_legs(legs, decisions, cuentas, as_of, abort_unapplied=True)
    control = control_rows(decide_transactions(legs).drop("estado_global").join(decisions, "transaccion_id"), as_of)
    return opened, new_accounts, journal, control


def reconcile_sites(legs: DataFrame) -> DataFrame:
    """Signed amount of each transaction at each site, legs of any status."""
    return legs.groupBy("transaccion_id", "sucursal").agg(
        money_sum(signed_amount("tipo_operacion", "monto")).alias("balance_transaccion"))


RECONCILE_SITES_SQL = """
SELECT transaccion_id, sucursal,
       CAST(sum(CASE WHEN tipo_operacion = 'DEBITO' THEN -monto ELSE monto END) AS DECIMAL(38,2)) AS balance_transaccion
FROM (SELECT DISTINCT * FROM transacciones_log) GROUP BY 1, 2
"""


def unbalanced_transactions(legs: DataFrame) -> DataFrame:
    """Transactions whose legs do not net to zero over all sites and statuses."""
    t = legs.groupBy("transaccion_id").agg(
        money_sum(signed_amount("tipo_operacion", "monto")).alias("neto"), F.count(F.lit(1)).alias("legs"),
        F.count_distinct("sucursal").alias("sitios"),
        F.array_join(F.sort_array(F.collect_set("estado")), ",").alias("estados"))
    return t.filter(F.col("neto") != 0)


UNBALANCED_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT transaccion_id,
         CAST(sum(CASE WHEN tipo_operacion = 'DEBITO' THEN -monto ELSE monto END) AS DECIMAL(38,2)) AS neto,
         count(*) AS legs, count(DISTINCT sucursal) AS sitios,
         array_to_string(list_sort(list_distinct(list(estado))), ',') AS estados
  FROM (SELECT DISTINCT * FROM transacciones_log) GROUP BY 1)
WHERE neto <> 0
"""


def newest_transaction_id(legs: DataFrame) -> DataFrame:
    """One-row frame with the transaction of the newest leg (ties by greatest id)."""
    return (legs.orderBy(F.col("timestamp_inicio").desc(), F.col("id").desc()).limit(1)
            .select(F.col("transaccion_id").alias("_txn")))


def transaction_audit(legs: DataFrame, txn: str | None = None) -> DataFrame:
    """All legs of ``txn`` at every site with the transaction's decision; the newest transaction by default.

    The journal is cut to the one transaction first (a one-row broadcast),
    and only its legs are de-duplicated.
    """
    if txn is None:
        target = newest_transaction_id(legs)
    else:
        target = legs.sparkSession.range(1).select(F.lit(txn).alias("_txn"))
    mine = distinct_rows(legs.join(F.broadcast(target), F.col("transaccion_id") == F.col("_txn"), "left_semi"))
    dec = decide_transactions(mine).select("transaccion_id", "estado_global")
    return mine.join(dec, "transaccion_id").select(
        "id", "sucursal", "cuenta_id", "tipo_operacion", "monto", "estado", "timestamp_inicio", "timestamp_prepare",
        "timestamp_final", "estado_global")


def newest_legs(legs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest distinct legs, numbered from 1; the journal is never de-duplicated whole."""
    from cuadra.operators.ranking import distinct_top_k
    cols = ["id", "transaccion_id", "sucursal", "cuenta_id", "tipo_operacion", "monto", "estado", "timestamp_inicio"]
    top = distinct_top_k(legs, [F.col("timestamp_inicio").desc(), F.col("id").desc()], k, "posicion")
    return top.select(F.col("posicion").cast("int").alias("posicion"), *cols)


NEWEST_LEGS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY timestamp_inicio DESC, id DESC) AS INTEGER) AS posicion, id, transaccion_id,
         sucursal, cuenta_id, tipo_operacion, monto, estado, timestamp_inicio
  FROM (SELECT DISTINCT * FROM transacciones_log))
WHERE posicion <= 5
"""


def account_statement(legs: DataFrame) -> DataFrame:
    """Per account in the journal: committed debits and credits, open legs, last settlement."""
    committed = F.col("estado") == "COMMITTED"
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    return legs.groupBy("sucursal", "cuenta_id").agg(
        F.coalesce(money_sum(F.when(committed & (F.col("tipo_operacion") == "DEBITO"), F.col("monto"))), zero)
        .alias("debitos"),
        F.coalesce(money_sum(F.when(committed & (F.col("tipo_operacion") == "CREDITO"), F.col("monto"))), zero)
        .alias("creditos"),
        F.count(F.lit(1)).alias("legs"), F.count_if(F.col("estado").isin(*OPEN_STATES)).alias("abiertos"),
        F.max("timestamp_final").alias("ultimo_cierre"))


ACCOUNT_STATEMENT_SQL = """
SELECT sucursal, cuenta_id,
       CAST(coalesce(sum(monto) FILTER (WHERE estado = 'COMMITTED' AND tipo_operacion = 'DEBITO'), 0) AS DECIMAL(38,2))
         AS debitos,
       CAST(coalesce(sum(monto) FILTER (WHERE estado = 'COMMITTED' AND tipo_operacion = 'CREDITO'), 0) AS DECIMAL(38,2))
         AS creditos,
       count(*) AS legs, count(*) FILTER (WHERE estado IN ('PENDING', 'PREPARED')) AS abiertos,
       max(timestamp_final) AS ultimo_cierre
FROM (SELECT DISTINCT * FROM transacciones_log) GROUP BY 1, 2
"""


def site_balance_totals(cuentas: DataFrame) -> DataFrame:
    """Accounts, balance total, null and negative balances per site: the conservation check."""
    return cuentas.groupBy("sucursal").agg(
        F.count(F.lit(1)).alias("cuentas"), money_sum("saldo").alias("saldo_total"),
        F.count_if(F.col("saldo").isNull()).alias("nulos"), F.count_if(F.col("saldo") < 0).alias("negativos"))


SITE_BALANCE_TOTALS_SQL = """
SELECT sucursal, count(*) AS cuentas, CAST(sum(saldo) AS DECIMAL(38,2)) AS saldo_total,
       count(*) FILTER (WHERE saldo IS NULL) AS nulos, count(*) FILTER (WHERE saldo < 0) AS negativos
FROM cuentas GROUP BY sucursal
"""


# -- jobs over a folder of tables -------------------------------------------------------------------------

def _legs(spark, base_dir):
    return journal_legs(read_table(spark, base_dir, "transacciones_log"))


def run_decide_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "decide_transactions")
    control_rows(decide_transactions(_legs(spark, base_dir))).write.parquet(f"{out}/control_2pc")
    return spark.read.parquet(f"{out}/control_2pc").select("transaccion_id", "votos_commit", "votos_abort",
                                                             "estado_global")


def run_commit_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    legs = _legs(spark, base_dir)
    cuentas = read_table(spark, base_dir, "cuentas")
    out = run_dir(spark, "commit_legs")
    decisions = decide_transactions(legs)
    decisions.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    changes = commit_legs(legs, cuentas, decisions)
    changes.write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    apply_account_changes(cuentas, changes).write.parquet(f"{out}/cuentas")
    close_legs(legs, decisions.filter(F.col("estado_global") == "CONFIRMADA"), cuentas).write.parquet(
        f"{out}/transacciones_log")
    control_rows(decisions.filter(F.col("estado_global") == "CONFIRMADA")).write.parquet(f"{out}/control_2pc")
    return changes


def run_abort_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    legs = _legs(spark, base_dir)
    out = run_dir(spark, "abort_legs")
    decisions = decide_transactions(legs)
    decisions.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    failing = decisions.filter(F.col("estado_global").isin("ABORTADA", "PREPARANDO"))
    aborted = abort_legs(legs, decisions)
    aborted.write.parquet(f"{out}/aborted")
    close_legs(legs, failing, None).write.parquet(f"{out}/transacciones_log")
    control_rows(failing.withColumn("estado_global", F.lit("ABORTADA"))).write.parquet(f"{out}/control_2pc")
    return spark.read.parquet(f"{out}/aborted")


def run_recover_open_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    legs = _legs(spark, base_dir)
    cuentas = read_table(spark, base_dir, "cuentas")
    out = run_dir(spark, "recover_open_transactions")
    opened, new_accounts, journal, control = recover_open_transactions(legs, cuentas)
    opened.write.parquet(f"{out}/decisions")
    new_accounts.write.parquet(f"{out}/cuentas")
    journal.write.parquet(f"{out}/transacciones_log")
    control.write.parquet(f"{out}/control_2pc")
    return spark.read.parquet(f"{out}/decisions")


def run_reconcile_sites(spark, base_dir):
    return reconcile_sites(_legs(spark, base_dir))


def run_unbalanced_transactions(spark, base_dir):
    return unbalanced_transactions(_legs(spark, base_dir))


def run_transaction_audit(spark, base_dir):
    return transaction_audit(read_table(spark, base_dir, "transacciones_log"))


def run_newest_legs(spark, base_dir):
    return newest_legs(read_table(spark, base_dir, "transacciones_log"))


def run_account_statement(spark, base_dir):
    return account_statement(_legs(spark, base_dir))


def run_site_balance_totals(spark, base_dir):
    return site_balance_totals(read_table(spark, base_dir, "cuentas"))


TRANSACTION_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM transacciones_log),
t AS (SELECT transaccion_id FROM l ORDER BY timestamp_inicio DESC, id DESC LIMIT 1),
d AS (
  SELECT transaccion_id,
         CASE WHEN coalesce(bool_or(tipo_operacion = 'DEBITO'), false) AND coalesce(bool_or(tipo_operacion = 'CREDITO'), false)
                   AND count(*) FILTER (WHERE estado IN ('PREPARED', 'COMMITTED')) = count(*) THEN 'CONFIRMADA'
              WHEN count(*) FILTER (WHERE estado = 'ABORTED') >= 1 THEN 'ABORTADA' ELSE 'PREPARANDO' END AS estado_global
  FROM l WHERE transaccion_id IN (SELECT transaccion_id FROM t) GROUP BY 1
)
SELECT l.id, l.sucursal, l.cuenta_id, l.tipo_operacion, l.monto, l.estado, l.timestamp_inicio, l.timestamp_prepare,
       l.timestamp_final, d.estado_global
FROM l JOIN d USING (transaccion_id)
"""
