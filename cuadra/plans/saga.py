"""Saga-mode transfers: check and mark the origin, credit the destination, debit the origin.

A failed step undoes the executed ones.  Outcomes are decided in request
order by the ordered balance fold; steps, events and the order payload are
derived from the outcomes, so they always agree with the balances.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.dates import business_id
from cuadra.functions.money import from_cents, money_sum, to_cents
from cuadra.operators.sequential import DEBIT, OPEN, fold_accounts
from cuadra.plans.transfers import account_book, classify_requests, new_account_snapshot, settle_serially
from cuadra.session import run_dir
from cuadra.sources.tables import distinct_rows, read_table

AS_OF = dt.datetime(2025, 5, 1, 0, 0, 0)
D15 = T.DecimalType(15, 2)
TS = T.TimestampNTZType()

# The three steps of a saga transfer, by number.
STEP_NAMES = ["Bloquear Fondos Origen", "Transferir a Destino", "Confirmar Débito Origen"]

# Step states for each outcome, steps 1 / 2 / 3.
STEP_STATES = {
    "COMPLETADA": ["EJECUTADO", "EJECUTADO", "EJECUTADO"],
    "FALLIDA": ["FALLIDO", "PENDIENTE", "PENDIENTE"],
    "COMPENSADA": ["COMPENSADO", "FALLIDO", "PENDIENTE"],
}

# Event trail for each outcome, in the order the events happen.
EVENTS = {
    "COMPLETADA": ["PASO COMPLETADO", "PASO COMPLETADO", "PASO COMPLETADO"],
    "FALLIDA": ["PASO_FALLIDO"],
    "COMPENSADA": ["PASO COMPLETADO", "PASO_FALLIDO", "COMPENSACION_EJECUTADA"],
}


def _site_db(site: Column) -> Column:
    return F.concat(F.lit("banco_"), F.lower(site))


def saga_transfers(cuentas: DataFrame, transferencias: DataFrame, workdir: str, as_of: dt.datetime = AS_OF):
    """Settle the ``SAGA`` requests in ``seq`` order.

    Step 1 fails on a bad amount, a missing origin or short funds (nothing
    changes); step 2 fails on a missing destination (compensated, nothing
    changes); otherwise the destination gains and the origin loses the amount,
    and only the origin's version is raised.  Returns ``(outcomes, accounts)``.
    """
    book = account_book(cuentas)
    requests = distinct_rows(transferencias).filter(F.col("modo") == "SAGA")
    classified = classify_requests(requests, book)
    decisions, balances, _ = settle_serially(
        classified, book, workdir, moves=F.col("destino_ok"), candidate=F.col("monto_ok") & F.col("origen_ok"))
    decided = classified.join(decisions, "txn_id", "left").withColumn(
        "_funds", F.coalesce(F.col("aceptada"), F.lit(False)))
    estado = (F.when(~F.col("_funds"), F.lit("FALLIDA"))
              .when(~F.col("destino_ok"), F.lit("COMPENSADA")).otherwise(F.lit("COMPLETADA")))
    paso = F.when(~F.col("_funds"), F.lit(1)).when(~F.col("destino_ok"), F.lit(2)).otherwise(F.lit(3))
    outcomes = decided.select(
        "txn_id", "seq", business_id("SAGA", "solicitado_en", "seq").alias("orden_id"), estado.alias("estado"),
        paso.cast("int").alias("paso_actual"), "cuenta_origen", "cuenta_destino", "monto", "sitio_destino",
        "solicitado_en")
    outcomes.write.parquet(f"{workdir}/outcomes")
    outcomes = outcomes.sparkSession.read.parquet(f"{workdir}/outcomes")
    gains = (outcomes.filter(F.col("estado") == "COMPLETADA").groupBy(F.col("cuenta_origen").alias("numero_cuenta"))
             .agg(F.count(F.lit(1)).alias("versiones")))
    accounts = new_account_snapshot(cuentas, balances, gains, as_of)
    return outcomes, accounts


def saga_orders(outcomes: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Saga order rows with the four-key payload."""
    datos = F.struct(F.col("cuenta_origen"), F.col("cuenta_destino"), F.col("monto").cast(D15).alias("monto"),
                     F.when(F.col("sitio_destino").isNotNull(), _site_db(F.col("sitio_destino"))).alias("db_destino"))
    return outcomes.select("orden_id", F.lit("TRANSFERENCIA").alias("tipo"), "estado", datos.alias("datos"),
                           "paso_actual", F.col("solicitado_en").alias("timestamp_inicio"),
                           F.lit(as_of).cast(TS).alias("timestamp_final"))


def saga_step_log(outcomes: DataFrame) -> DataFrame:
    """Three step rows per order with each step's final status; ``fallido`` marks the failed step."""
    states = F.create_map(*[x for k, v in STEP_STATES.items() for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])
    steps = F.arrays_zip(F.sequence(F.lit(1), F.lit(3)).alias("numero_paso"),
                         F.array(*[F.lit(s) for s in STEP_NAMES]).alias("nombre_paso"),
                         F.element_at(states, F.col("estado")).alias("estado"))
    rows = outcomes.select("orden_id", F.inline(steps))
    return rows.select("orden_id", F.col("numero_paso").cast("int"), "nombre_paso", "estado",
                       (F.col("estado") == "FALLIDO").alias("fallido"))


def step_rows(outcomes: DataFrame) -> DataFrame:
    """Step table rows (with actions and error text) for the orders of a run."""
    s = saga_step_log(outcomes).join(outcomes.select("orden_id", "solicitado_en", "cuenta_destino"), "orden_id")
    error = F.when(F.col("fallido") & (F.col("numero_paso") == 1), F.lit("Fondos insuficientes o cuenta origen inválida")) \
        .when(F.col("fallido"), F.concat(F.lit("Cuenta destino no encontrada: "), F.coalesce("cuenta_destino", F.lit(""))))
    return s.select(
        F.xxhash64("orden_id", "numero_paso").alias("id"), "orden_id", "numero_paso", "nombre_paso", "estado",
        F.when(F.col("estado").isin("EJECUTADO", "COMPENSADO"), F.col("nombre_paso")).alias("accion_ejecutada"),
        F.when(F.col("estado") == "COMPENSADO", F.concat(F.lit("Revertir "), F.col("nombre_paso")))
        .alias("compensacion_ejecutada"),
        F.when(F.col("estado").isin("EJECUTADO", "COMPENSADO", "FALLIDO"), F.col("solicitado_en"))
        .alias("timestamp_ejecucion"),
        F.when(F.col("estado") == "COMPENSADO", F.col("solicitado_en")).alias("timestamp_compensacion"),
        error.alias("error_mensaje"))


def saga_event_trail(outcomes: DataFrame) -> DataFrame:
    """Numbered events of every order, in the order they happen."""
    trail = F.create_map(*[x for k, v in EVENTS.items() for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])
    rows = outcomes.select("orden_id", "solicitado_en",
                           F.posexplode(F.element_at(trail, F.col("estado"))).alias("pos", "tipo_evento"))
    return rows.select("orden_id", (F.col("pos") + 1).cast("int").alias("numero_evento"), "tipo_evento",
                       F.concat(F.col("tipo_evento"), F.lit(" "), F.col("orden_id")).alias("descripcion"),
                       F.col("solicitado_en").alias("timestamp_evento"))


def saga_payload_json(saga_ordenes: DataFrame) -> DataFrame:
    """The payload as JSON text: all four keys in order, nulls kept, amounts with two decimals."""
    return saga_ordenes.select("orden_id", F.when(F.col("datos").isNotNull(), F.to_json(
        F.col("datos"), {"ignoreNullFields": "false"})).alias("datos_json"))


SAGA_PAYLOAD_JSON_SQL = """
SELECT orden_id,
       CASE WHEN datos IS NULL THEN NULL ELSE
         '{"cuenta_origen":' || coalesce(CAST(to_json(datos.cuenta_origen) AS VARCHAR), 'null')
         || ',"cuenta_destino":' || coalesce(CAST(to_json(datos.cuenta_destino) AS VARCHAR), 'null')
         || ',"monto":' || coalesce(printf('%.2f', datos.monto), 'null')
         || ',"db_destino":' || coalesce(CAST(to_json(datos.db_destino) AS VARCHAR), 'null') || '}' END AS datos_json
FROM saga_ordenes
"""


def saga_outcome_summary(saga_ordenes: DataFrame) -> DataFrame:
    """Orders, open orders and amounts per status and step reached."""
    return saga_ordenes.groupBy("estado", "paso_actual").agg(
        F.count(F.lit(1)).alias("ordenes"), F.count_if(F.col("timestamp_final").isNull()).alias("abiertas"),
        money_sum("datos.monto").alias("monto_total"))


SAGA_OUTCOME_SUMMARY_SQL = """
SELECT estado, paso_actual, count(*) AS ordenes, count(*) FILTER (WHERE timestamp_final IS NULL) AS abiertas,
       CAST(sum(datos.monto) AS DECIMAL(38,2)) AS monto_total
FROM saga_ordenes GROUP BY 1, 2
"""


def newest_order_audit(saga_ordenes: DataFrame, saga_pasos: DataFrame) -> DataFrame:
    """The newest order (greatest start time, then id) with its steps in step order."""
    newest = (saga_ordenes.orderBy(F.col("timestamp_inicio").desc(), F.col("orden_id").desc()).limit(1)
              .select("orden_id", F.col("estado").alias("estado_orden"), "paso_actual"))
    steps = distinct_rows(saga_pasos.join(F.broadcast(newest.select("orden_id")), "orden_id", "left_semi"))
    return (F.broadcast(newest).join(steps, "orden_id")
            .select("orden_id", "estado_orden", "paso_actual", "numero_paso", "nombre_paso",
                    F.col("estado").alias("estado_paso"), "error_mensaje")
            .orderBy("numero_paso"))


SAGA_AUDIT_SQL = """
WITH o AS (SELECT * FROM saga_ordenes ORDER BY timestamp_inicio DESC, orden_id DESC LIMIT 1)
SELECT o.orden_id, o.estado AS estado_orden, o.paso_actual, p.numero_paso, p.nombre_paso, p.estado AS estado_paso,
       p.error_mensaje
FROM o JOIN (SELECT DISTINCT * FROM saga_pasos) p ON p.orden_id = o.orden_id
"""


# -- recovery of stopped orders --------------------------------------------------------------------------

def _step_states(saga_pasos: DataFrame) -> DataFrame:
    steps = distinct_rows(saga_pasos)
    return steps.groupBy("orden_id").agg(
        F.min(F.when(F.col("estado") == "FALLIDO", F.col("numero_paso"))).alias("paso_fallido"),
        *[F.max(F.when((F.col("numero_paso") == n) & (F.col("estado") == "EJECUTADO"), True)).alias(f"ej{n}")
          for n in (1, 2, 3)],
        F.max(F.when((F.col("numero_paso") == 3) & (F.col("estado") == "PENDIENTE"), True)).alias("pend3"))


def _run_fold(events: DataFrame, workdir: str, name: str) -> DataFrame:
    folded = fold_accounts(events, [F.col("_ts").asc_nulls_first(), F.col("_oid").asc_nulls_first(), F.col("_k")])
    path = f"{workdir}/{name}"
    folded.write.parquet(path)
    return folded.sparkSession.read.parquet(path)


def _opens(book: DataFrame) -> DataFrame:
    return book.select(F.col("numero_cuenta").alias("acct"), F.lit(OPEN).alias("kind"), to_cents("saldo").alias("amt"),
                       F.lit(None).cast("string").alias("rid"), F.lit(None).cast(TS).alias("_ts"),
                       F.lit(None).cast("string").alias("_oid"), F.lit(-1).alias("_k"))


def _apply_fold_balances(cuentas: DataFrame, folded: DataFrame, version_delta: DataFrame, as_of: dt.datetime):
    """Snapshot with the fold's final balances and a version change per account."""
    b = folded.filter(F.col("kind") == OPEN).select(F.col("acct").alias("numero_cuenta"), F.col("balance").alias("_c"))
    v = version_delta.select("numero_cuenta", F.col("delta").alias("_delta"))
    j = distinct_rows(cuentas).join(b, "numero_cuenta", "left").join(v, "numero_cuenta", "left")
    j = j.withColumn("_dv", F.when(F.col("saldo").isNotNull(), F.col("_delta")))  # without a balance an account counts as missing
    new_saldo = F.when(F.col("_c").isNotNull() & F.col("saldo").isNotNull(), from_cents("_c", D15)).otherwise(F.col("saldo"))
    changed = (new_saldo != F.col("saldo")) | F.col("_dv").isNotNull()
    return j.select("id", "numero_cuenta", "titular", new_saldo.alias("saldo"), "sucursal", "fecha_creacion",
                    F.when(changed, F.lit(as_of).cast(TS)).otherwise(F.col("ultima_modificacion"))
                    .alias("ultima_modificacion"),
                    (F.col("version") + F.coalesce(F.col("_dv"), F.lit(0))).cast("int").alias("version"))


def compensation_events(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One ``COMPENSACION_EJECUTADA`` event for each compensated order."""
    return orders.select("orden_id", F.lit("COMPENSACION_EJECUTADA").alias("tipo_evento"),
                         F.concat(F.lit("Compensación de "), F.col("orden_id")).alias("descripcion"),
                         F.lit(as_of).cast(TS).alias("timestamp_evento"))


def saga_compensate(saga_ordenes: DataFrame, saga_pasos: DataFrame, cuentas: DataFrame, workdir: str,
                    as_of: dt.datetime = AS_OF):
    """Finish compensation of orders left ``COMPENSANDO``, in start order.

    Executed steps before the failed one are undone: step 2 by taking the
    amount back from the destination (it fails when the destination is
    missing or short, and then nothing of the order changes), step 1 by
    lowering the origin's version.  Returns ``(result, accounts, steps, events)``.
    """
    book = account_book(cuentas)
    orders = saga_ordenes.filter(F.col("estado") == "COMPENSANDO").join(_step_states(saga_pasos), "orden_id", "left")
    known = book.select(F.col("numero_cuenta").alias("_d"), F.lit(True).alias("_dest_ok"))
    orders = orders.join(known, F.col("datos.cuenta_destino") == F.col("_d"), "left").drop("_d")
    failed = F.col("paso_fallido")
    undo2 = failed.isNotNull() & (failed > 2) & F.coalesce(F.col("ej2"), F.lit(False))
    undo1 = failed.isNotNull() & (failed > 1) & F.coalesce(F.col("ej1"), F.lit(False))
    valid2 = (F.col("datos").isNotNull() & F.col("datos.monto").isNotNull() & F.col("datos.cuenta_destino").isNotNull()
              & F.col("_dest_ok").isNotNull())
    orders = orders.select("*", undo1.alias("undo1"), undo2.alias("undo2"), valid2.alias("valid2"))
    orders.write.parquet(f"{workdir}/compensating")
    orders = orders.sparkSession.read.parquet(f"{workdir}/compensating")
    rev = orders.filter(F.col("undo2") & F.col("valid2")).select(
        F.col("datos.cuenta_destino").alias("acct"), F.lit(DEBIT).alias("kind"), to_cents("datos.monto").alias("amt"),
        F.col("orden_id").alias("rid"), F.col("timestamp_inicio").alias("_ts"), F.col("orden_id").alias("_oid"),
        F.lit(1).alias("_k"))
    folded = _run_fold(_opens(book).unionByName(rev), workdir, "fold")
    ok = folded.filter(F.col("kind") == DEBIT).select(F.col("rid").alias("orden_id"), F.col("accepted").alias("_rev_ok"))
    res = orders.join(ok, "orden_id", "left")
    done = (F.col("paso_fallido").isNotNull()
            & (~F.col("undo2") | (F.col("valid2") & F.coalesce(F.col("_rev_ok"), F.lit(False)))))
    res = res.select("*", done.alias("_done"))
    result = res.select("orden_id", F.when(F.col("_done"), F.lit("COMPENSADA")).otherwise(F.lit("COMPENSANDO"))
                        .alias("estado_nuevo"),
                        F.when(F.col("_done"), F.col("undo1").cast("int") + F.col("undo2").cast("int"))
                        .otherwise(F.lit(0)).cast("int").alias("pasos_compensados"))
    vdelta = (res.filter(F.col("_done") & F.col("undo1"))
              .groupBy(F.col("datos.cuenta_origen").alias("numero_cuenta")).agg((-F.count(F.lit(1))).alias("delta")))
    accounts = _apply_fold_balances(cuentas, folded, vdelta, as_of)
    comp = res.filter("_done").select("orden_id", "undo1", "undo2")
    steps = distinct_rows(saga_pasos).join(comp, "orden_id", "left")
    flip = (((F.col("numero_paso") == 1) & F.coalesce(F.col("undo1"), F.lit(False)))
            | ((F.col("numero_paso") == 2) & F.coalesce(F.col("undo2"), F.lit(False))))
    steps = steps.select(*[F.when(flip, F.lit("COMPENSADO")).otherwise(F.col("estado")).alias("estado") if c == "estado"
                           else F.when(flip, F.lit(as_of).cast(TS)).otherwise(F.col(c)).alias(c)
                           if c == "timestamp_compensacion" else F.col(c) for c in saga_pasos.columns])
    events = compensation_events(comp, as_of)
    new_orders = saga_ordenes.join(result, "orden_id", "left").select(
        *[F.coalesce(F.col("estado_nuevo"), F.col("estado")).alias("estado") if c == "estado"
          else F.when(F.col("estado_nuevo") == "COMPENSADA", F.lit(as_of).cast(TS)).otherwise(F.col(c)).alias(c)
          if c == "timestamp_final" else F.col(c) for c in saga_ordenes.columns])
    return result, accounts, steps, events, new_orders


def saga_resume(saga_ordenes: DataFrame, saga_pasos: DataFrame, cuentas: DataFrame, workdir: str,
                as_of: dt.datetime = AS_OF, max_rounds: int | None = None):
    """Restart orders ``EN PROGRESO`` that stopped after the credit: debit the origin or compensate.

    Orders run in start order against balances that include earlier orders
    of this job.  A compensation takes the credit back from the destination,
    so it competes for funds with later debits; the fold is repeated with
    the compensations of the last round until no outcome changes.
    Returns ``(result, accounts, steps, events, new_orders)``.
    """
    spark = saga_ordenes.sparkSession
    book = account_book(cuentas)
    orders = saga_ordenes.filter(F.col("estado") == "EN PROGRESO").join(_step_states(saga_pasos), "orden_id", "left")
    names = book.select(F.col("numero_cuenta").alias("_n"))
    orders = (orders.join(names.withColumn("_o_ok", F.lit(True)), F.col("datos.cuenta_origen") == F.col("_n"), "left")
              .drop("_n")
              .join(names.withColumn("_d_ok", F.lit(True)), F.col("datos.cuenta_destino") == F.col("_n"), "left")
              .drop("_n"))
    runnable = (F.coalesce(F.col("ej1"), F.lit(False)) & F.coalesce(F.col("ej2"), F.lit(False))
                & F.coalesce(F.col("pend3"), F.lit(False)))
    valid3 = (F.col("datos").isNotNull() & F.col("datos.monto").isNotNull() & F.col("datos.cuenta_origen").isNotNull()
              & F.col("datos.cuenta_destino").isNotNull() & F.col("datos.db_destino").isNotNull() & F.col("_o_ok").isNotNull())
    valid_rev = (F.col("datos").isNotNull() & F.col("datos.monto").isNotNull()
                 & F.col("datos.cuenta_destino").isNotNull() & F.col("_d_ok").isNotNull())
    orders = orders.select("*", runnable.alias("runnable"), valid3.alias("valid3"), valid_rev.alias("valid_rev"))
    orders.write.parquet(f"{workdir}/in_progress")
    orders = spark.read.parquet(f"{workdir}/in_progress")
    run = orders.filter("runnable")

    def ev(df, acct, rid_suffix, k):
        return df.select(F.col(acct).alias("acct"), F.lit(DEBIT).alias("kind"), to_cents("datos.monto").alias("amt"),
                         F.concat(F.col("orden_id"), F.lit(rid_suffix)).alias("rid"),
                         F.col("timestamp_inicio").alias("_ts"), F.col("orden_id").alias("_oid"), F.lit(k).alias("_k"))

    debits = ev(run.filter("valid3"), "datos.cuenta_origen", ":3", 0)
    base = _opens(book).unionByName(debits)
    failed_static = run.filter(~F.col("valid3")).select("orden_id")
    prev_failed = None
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"no fixed point after {max_rounds} rounds")
        if prev_failed is None:
            failed = failed_static
        else:
            failed = failed_static.unionByName(prev_failed)
        revs = ev(run.filter("valid_rev").join(failed, "orden_id", "left_semi"), "datos.cuenta_destino", ":r", 1)
        folded = _run_fold(base.unionByName(revs), workdir, f"round_{rounds:04d}")
        step3 = folded.filter((F.col("kind") == DEBIT) & F.col("rid").endswith(":3"))
        now_failed = step3.filter(~F.col("accepted")).select(
            F.expr("substring(rid, 1, length(rid) - 2)").alias("orden_id"))
        if prev_failed is None:
            changed = now_failed.limit(1).count()
        else:
            a = now_failed.withColumn("_a", F.lit(1))
            b = prev_failed.withColumn("_b", F.lit(1))
            changed = a.join(b, "orden_id", "full_outer").filter(F.col("_a").isNull() | F.col("_b").isNull()) \
                .limit(1).count()
        prev_failed = now_failed
        if changed == 0:
            break
    decided = folded.filter(F.col("kind") == DEBIT).select(
        F.expr("substring(rid, 1, length(rid) - 2)").alias("orden_id"),
        F.expr("substring(rid, length(rid), 1)").alias("_what"), "accepted")
    piv = decided.groupBy("orden_id").agg(
        F.max(F.when(F.col("_what") == "3", F.col("accepted"))).alias("_ok3"),
        F.max(F.when(F.col("_what") == "r", F.col("accepted"))).alias("_okr"))
    res = orders.join(piv, "orden_id", "left")
    ok3 = F.col("runnable") & F.coalesce(F.col("_ok3"), F.lit(False))
    okr = F.coalesce(F.col("_okr"), F.lit(False))
    estado = (F.when(~F.col("runnable"), F.col("estado")).when(ok3, F.lit("COMPLETADA"))
              .when(okr, F.lit("COMPENSADA")).otherwise(F.lit("COMPENSANDO")))
    paso = F.when(F.col("runnable"), F.lit(3)).otherwise(F.col("paso_actual"))
    res = res.select("*", estado.alias("estado_nuevo"), paso.cast("int").alias("paso_nuevo"))
    result = res.select("orden_id", "estado_nuevo", F.col("paso_nuevo").alias("paso_actual"))
    origin_gain = (res.filter(F.col("estado_nuevo") == "COMPENSADA")
                   .groupBy(F.col("datos.cuenta_origen").alias("numero_cuenta")).agg((-F.count(F.lit(1))).alias("delta")))
    accounts = _apply_fold_balances(cuentas, folded, origin_gain, as_of)
    st = res.select("orden_id", "estado_nuevo").filter(F.col("estado_nuevo").isin("COMPLETADA", "COMPENSADA", "COMPENSANDO"))
    steps = distinct_rows(saga_pasos).join(st, "orden_id", "left")
    n = F.col("numero_paso")
    new_state = (F.when(F.col("estado_nuevo") == "COMPLETADA", F.when(n == 3, F.lit("EJECUTADO")))
                 .when(F.col("estado_nuevo") == "COMPENSADA",
                       F.when(n == 3, F.lit("FALLIDO")).otherwise(F.lit("COMPENSADO")))
                 .when(F.col("estado_nuevo") == "COMPENSANDO", F.when(n == 3, F.lit("FALLIDO"))))
    undone = (F.col("estado_nuevo") == "COMPENSADA") & (n < 3)
    steps = steps.select(*[F.coalesce(new_state, F.col("estado")).alias("estado") if c == "estado"
                           else F.when(undone, F.lit(as_of).cast(TS)).otherwise(F.col(c)).alias(c)
                           if c == "timestamp_compensacion" else F.col(c) for c in saga_pasos.columns])
    events = compensation_events(res.filter(F.col("estado_nuevo") == "COMPENSADA"), as_of)
    new_orders = saga_ordenes.join(result.withColumnRenamed("paso_actual", "_p"), "orden_id", "left").select(
        *[F.coalesce(F.col("estado_nuevo"), F.col("estado")).alias("estado") if c == "estado"
          else F.coalesce(F.col("_p"), F.col("paso_actual")).alias("paso_actual") if c == "paso_actual"
          else F.when(F.col("estado_nuevo").isin("COMPLETADA", "COMPENSADA"), F.lit(as_of).cast(TS))
          .otherwise(F.col(c)).alias(c) if c == "timestamp_final" else F.col(c) for c in saga_ordenes.columns])
    return result, accounts, steps, events, new_orders


# -- jobs over a folder of tables -------------------------------------------------------------------------

def _saga_outcomes(spark, base_dir, job):
    out = run_dir(spark, job)
    outcomes, accounts = saga_transfers(read_table(spark, base_dir, "cuentas"),
                                        read_table(spark, base_dir, "transferencias"), out)
    return out, outcomes, accounts


def run_saga_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    out, outcomes, accounts = _saga_outcomes(spark, base_dir, "saga_transfers")
    saga_orders(outcomes).write.parquet(f"{out}/saga_ordenes")
    step_rows(outcomes).write.parquet(f"{out}/saga_pasos")
    saga_event_trail(outcomes).write.parquet(f"{out}/saga_eventos")
    accounts.write.parquet(f"{out}/cuentas")
    return outcomes.select("txn_id", "seq", "orden_id", "estado", "paso_actual")


def run_saga_step_log(spark, base_dir):
    _, outcomes, _ = _saga_outcomes(spark, base_dir, "saga_step_log")
    return saga_step_log(outcomes)


def run_saga_event_trail(spark, base_dir):
    _, outcomes, _ = _saga_outcomes(spark, base_dir, "saga_event_trail")
    return saga_event_trail(outcomes).select("orden_id", "numero_evento", "tipo_evento")


def run_saga_compensate(spark, base_dir):
    out = run_dir(spark, "saga_compensate")
    result, accounts, steps, events, orders = saga_compensate(
        read_table(spark, base_dir, "saga_ordenes"), read_table(spark, base_dir, "saga_pasos"),
        read_table(spark, base_dir, "cuentas"), out)
    result.write.parquet(f"{out}/result")
    accounts.write.parquet(f"{out}/cuentas")
    steps.write.parquet(f"{out}/saga_pasos")
    events.write.parquet(f"{out}/saga_eventos")
    orders.write.parquet(f"{out}/saga_ordenes")
    return spark.read.parquet(f"{out}/result")


def run_saga_resume(spark, base_dir):
    out = run_dir(spark, "saga_resume")
    result, accounts, steps, events, orders = saga_resume(
        read_table(spark, base_dir, "saga_ordenes"), read_table(spark, base_dir, "saga_pasos"),
        read_table(spark, base_dir, "cuentas"), out)
    result.write.parquet(f"{out}/result")
    accounts.write.parquet(f"{out}/cuentas")
    steps.write.parquet(f"{out}/saga_pasos")
    events.write.parquet(f"{out}/saga_eventos")
    orders.write.parquet(f"{out}/saga_ordenes")
    return spark.read.parquet(f"{out}/result")


def run_saga_audit(spark, base_dir):
    return newest_order_audit(read_table(spark, base_dir, "saga_ordenes"), read_table(spark, base_dir, "saga_pasos"))


def run_saga_payload_json(spark, base_dir):
    return saga_payload_json(read_table(spark, base_dir, "saga_ordenes"))


def run_saga_outcome_summary(spark, base_dir):
    return saga_outcome_summary(read_table(spark, base_dir, "saga_ordenes"))

