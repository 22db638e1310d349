"""Continuous settlement of transfer requests as they arrive.

Each micro-batch of distinct requests is posted in ``seq`` order against the
account snapshot left by the previous batch, with the same serial fold as
the batch job.  Batch ``b`` reads snapshot ``v=b-1`` and writes ``v=b`` and
its decisions; a replayed batch rewrites the same folders, and requests
decided by an earlier batch are skipped, so a restart neither loses nor
repeats a transfer.  Retries repeat the ``seq`` of their request and are
dropped however late they come; the ones seen are kept on disk.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadra.plans.transfers import (account_counts, static_reason, account_book, classify_requests,
                                    new_account_snapshot, settle_serially)
from cuadra.sources.schemas import CUENTAS, TRANSFERENCIAS
from cuadra.streaming.state import state_on_disk

REQUEST_COLUMNS = TRANSFERENCIAS.fieldNames()


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRANSFERENCIAS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_requests(stream: DataFrame) -> DataFrame:
    """The first arrival of each request; retries repeat its ``seq`` and are dropped however late they come."""
    return stream.dropDuplicates(["seq"])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _snapshot(spark: SparkSession, root: str, batch_id: int, initial: DataFrame) -> DataFrame:
    """The snapshot left by the newest earlier batch, or the initial one."""
    for b in range(batch_id - 1, -1, -1):
        if _exists(spark, f"{root}/cuentas/v={b:010d}/_SUCCESS"):
            return spark.read.schema(CUENTAS).parquet(f"{root}/cuentas/v={b:010d}")
    return initial


def settle_stream(stream: DataFrame, cuentas: DataFrame, root: str, checkpoint_dir: str,
                  as_of: dt.datetime = dt.datetime(2025, 5, 1), available_now: bool = True) -> StreamingQuery:
    """Start the settlement stream; decisions go to ``root/decisions``, snapshots to ``root/cuentas``."""
    spark = stream.sparkSession

    def settle_batch(batch: DataFrame, batch_id: int) -> None:
        accounts = _snapshot(spark, root, batch_id, cuentas)
        requests = batch.select(*REQUEST_COLUMNS)
        if _exists(spark, f"{root}/decisions"):
            done = spark.read.parquet(f"{root}/decisions").filter(F.col("lote") < batch_id).select("txn_id").hint("merge")
            requests = requests.join(done, "txn_id", "left_anti")
        book = account_book(accounts)
        classified = classify_requests(requests, book)
        work = f"{root}/work/lote={batch_id:010d}/{uuid.uuid4().hex}"  # a repeated batch writes anew
        decisions, balances, _ = settle_serially(classified, book, work)
        decided = classified.join(decisions, "txn_id", "left").withColumn(
            "aceptada", F.coalesce(F.col("aceptada"), F.lit(False)))
        out = decided.select(
            "txn_id", "seq", F.when(F.col("aceptada"), F.lit("CONFIRMADA")).otherwise(F.lit("ABORTADA"))
            .alias("estado_global"),
            F.when(F.col("aceptada"), F.lit(None).cast("string"))
            .otherwise(F.coalesce(static_reason(), F.lit("saldo_insuficiente"))).alias("motivo"))
        out.write.mode("overwrite").parquet(f"{root}/decisions/lote={batch_id}")
        accepted = decided.filter("aceptada")
        snapshot = new_account_snapshot(accounts, balances, account_counts(accepted), as_of)
        snapshot.write.mode("overwrite").parquet(f"{root}/cuentas/v={batch_id:010d}")

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    with state_on_disk(spark):
        return (distinct_requests(stream).writeStream.foreachBatch(settle_batch)
                .option("checkpointLocation", checkpoint_dir).trigger(**trig).start())


def run_stream_transfer_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    from cuadra.session import run_dir
    from cuadra.sources.tables import read_table
    out = run_dir(spark, "stream_transfer_settlement")
    q = settle_stream(request_stream(spark, f"{base_dir}/transferencias.parquet*"),
                      read_table(spark, base_dir, "cuentas"), out, f"{out}/checkpoint")
    q.awaitTermination()
    decisions = spark.read.parquet(f"{out}/decisions")
    return decisions.select("txn_id", "seq", "estado_global", "motivo", F.col("lote").cast("bigint").alias("lote"))
