"""Decisions on transactions while the votes of their sites arrive.

The state of a transaction holds the ids of the legs seen and their votes.  A
decision is given as soon as the votes suffice; a transaction that still
waits when its time runs out is aborted by a timer, whether or not anything
more arrives.  A later leg still counts, and corrects the decision.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cuadra.plans.journal import COMMIT_VOTES
from cuadra.session import run_dir
from cuadra.sources.schemas import TRANSACCIONES_LOG
from cuadra.streaming.state import state_on_disk

STATE = "ids array<long>, commits int, aborts int, debit boolean, credit boolean, given int, expired boolean"
DECISION = "transaccion_id string, votos_commit int, votos_abort int, estado_global string, motivo string, version int"


class Votes(StatefulProcessor):
    """Gives a row for a transaction each time its decision is made or corrected; ``version`` counts them."""

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("votes", STATE)

    def _decide(self, key: tuple, s: dict) -> Iterator[Row]:
        """The decision if there is one yet; the votes are kept in any case."""
        status, reason = None, None
        if s["debit"] and s["credit"] and s["commits"] == len(s["ids"]):
            status = "CONFIRMADA"
        elif s["aborts"] or s["expired"]:
            status, reason = "ABORTADA", "voto_abort" if s["aborts"] else "tiempo_agotado"
        s["given"] += status is not None
        self.state.update(tuple(s.values()))
        if status:
            yield Row(transaccion_id=key[0], votos_commit=s["commits"], votos_abort=s["aborts"], estado_global=status, motivo=reason, version=s["given"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        names = [c.split()[0] for c in STATE.split(", ")]
        s = dict(zip(names, self.state.get() if self.state.exists() else ([], 0, 0, False, False, 0, False)))
        s["ids"], before = list(s["ids"]), len(s["ids"])
        for leg in rows:
            if leg.id in s["ids"]:
                continue
            s["ids"].append(leg.id)
            s["commits"] += leg.estado in COMMIT_VOTES
            s["aborts"] += leg.estado == "ABORTED"
            s["debit"] |= leg.tipo_operacion == "DEBITO"
            s["credit"] |= leg.tipo_operacion == "CREDITO"
        if len(s["ids"]) == before:
            return
        found = list(self._decide(key, s))
        if not found:
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.wait_ms)
        yield from found

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        s = dict(zip([c.split()[0] for c in STATE.split(", ")], self.state.get()))
        confirmed = s["debit"] and s["credit"] and s["commits"] == len(s["ids"])
        if not (confirmed or s["aborts"] or s["expired"]):
            yield from self._decide(key, s | {"ids": list(s["ids"]), "expired": True})


def decide_stream(legs: DataFrame, folder: str, checkpoint_dir: str, wait_ms: int = 60_000, every: str = "10 seconds") -> StreamingQuery:
    """Decide the transactions of a stream of journal legs; every decision and correction goes to ``folder``.

    ``every`` is the time between micro-batches, which also run without new
    legs to see to the timers.  Copies of a leg share its id and count once.  A repeated micro-batch
    writes its own folder again, so a restart loses and repeats nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/lote={batch_id}")

    votes = legs.select("transaccion_id", "id", "estado", "tipo_operacion").groupBy("transaccion_id").transformWithState(
        Votes(wait_ms), DECISION, "Update", "ProcessingTime")
    with state_on_disk(legs.sparkSession):
        return votes.writeStream.outputMode("update").foreachBatch(write).option(
            "checkpointLocation", checkpoint_dir).trigger(processingTime=every).start()


def latest_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The decision that holds for each transaction."""
    rest = ("votos_commit", "votos_abort", "estado_global", "motivo")
    return spark.read.schema(DECISION).parquet(folder).groupBy("transaccion_id").agg(F.max_by(F.struct(*rest), "version").alias("_d")).select(
        "transaccion_id", "_d.*")


def wait_idle(query: StreamingQuery) -> None:
    """Wait until a micro-batch that starts after this call has found nothing new (timers keep such batches coming, so the stream never rests)."""
    seen = query.lastProgress.batchId if query.lastProgress else -1
    while query.isActive and not ((p := query.lastProgress) and p.batchId > seen + 1 and p.numInputRows == 0):
        time.sleep(0.1)
    if query.exception():
        raise query.exception()


def finish(query: StreamingQuery, wait_ms: int) -> None:
    """Stop a query once all that its source has now is decided: after the last leg, time runs out for the rest."""
    wait_idle(query)
    time.sleep(wait_ms / 1000)
    wait_idle(query)
    query.stop()


STREAM_DECIDE_TRANSACTIONS_SQL = """
WITH d AS (
  SELECT transaccion_id, CAST(count(*) FILTER (WHERE estado IN ('PREPARED', 'COMMITTED')) AS INTEGER) AS votos_commit,
         CAST(count(*) FILTER (WHERE estado = 'ABORTED') AS INTEGER) AS votos_abort,
         bool_or(tipo_operacion = 'DEBITO') AND bool_or(tipo_operacion = 'CREDITO')
           AND bool_and(estado IN ('PREPARED', 'COMMITTED')) AS confirmada
  FROM (SELECT DISTINCT * FROM transacciones_log) GROUP BY 1
)
SELECT transaccion_id, votos_commit, votos_abort, CASE WHEN confirmada THEN 'CONFIRMADA' ELSE 'ABORTADA' END AS estado_global,
       CASE WHEN confirmada THEN NULL WHEN votos_abort >= 1 THEN 'voto_abort' ELSE 'tiempo_agotado' END AS motivo
FROM d
"""


def run_stream_decide_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole journal as a stream; transactions without all votes are aborted a second after the last leg."""
    out, wait_ms = run_dir(spark, "stream_decide_transactions"), 1000
    legs = spark.readStream.schema(TRANSACCIONES_LOG).parquet(f"{base_dir}/transacciones_log.parquet*")
    finish(decide_stream(legs, f"{out}/decisiones", f"{out}/checkpoint", wait_ms, "1 second"), wait_ms)
    return latest_decisions(spark, f"{out}/decisiones")
