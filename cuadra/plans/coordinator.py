"""The coordinator's day: recovery of open transactions, settlement of new requests, one control table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.plans.journal import control_rows, decide_transactions, journal_legs, recover_open_transactions
from cuadra.plans.transfers import settle_transfers
from cuadra.session import run_dir
from cuadra.sources.tables import read_tables


def coordinator_day(cuentas: DataFrame, transferencias: DataFrame, transacciones_log: DataFrame, workdir: str) -> DataFrame:
    """Recover, then settle from the balances that recovery left; returns the control table.

    Writes to ``workdir`` the account snapshot (``cuentas``), the journal with
    its open legs closed and the new legs (``transacciones_log``) and one
    control row per transaction (``control_2pc``).  Run again on these tables,
    it moves no money: settled requests are in the journal.
    """
    spark = cuentas.sparkSession
    legs = journal_legs(transacciones_log)
    opened, accounts, journal, _ = recover_open_transactions(legs, cuentas)
    accounts.write.parquet(f"{workdir}/cuentas_recuperadas")
    journal.write.parquet(f"{workdir}/transacciones_log")
    recovered = spark.read.schema(transacciones_log.schema).parquet(f"{workdir}/transacciones_log")

    old = decide_transactions(legs).join(opened.select("transaccion_id", "decision"), "transaccion_id", "left").withColumn(
        "estado_global", F.coalesce("decision", "estado_global"))
    closed = recovered.groupBy("transaccion_id").agg(F.max("timestamp_final").alias("_cierre"))
    old = control_rows(old).join(closed, "transaccion_id").withColumn(
        "timestamp_decision", F.when(F.col("timestamp_decision").isNotNull(), F.coalesce("_cierre", "timestamp_decision"))).drop("_cierre")

    settled = settle_transfers(spark.read.schema(cuentas.schema).parquet(f"{workdir}/cuentas_recuperadas"), transferencias, recovered,
                               f"{workdir}/settlement")
    sites = F.sort_array(F.array_distinct(F.transform("participantes", F.upper)))
    old.unionByName(settled["control"]).withColumn("participantes", sites).write.parquet(f"{workdir}/control_2pc")
    settled["cuentas"].write.parquet(f"{workdir}/cuentas")
    # the new legs' ids start above the journal's greatest, so they are written before they join it
    settled["legs"].write.parquet(f"{workdir}/new_legs")
    spark.read.parquet(f"{workdir}/new_legs").select(*transacciones_log.columns).write.mode("append").parquet(f"{workdir}/transacciones_log")
    return spark.read.parquet(f"{workdir}/control_2pc")


def run_coordinator_control_table(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = read_tables(spark, base_dir, "cuentas", "transferencias", "transacciones_log")
    return coordinator_day(*tables, run_dir(spark, "coordinator_day")).select(
        "transaccion_id", "estado_global", "participantes", "votos_commit", "votos_abort")
