"""Structured Streaming over the sales feed: partitioned ingest and running branch-day totals.

Copies of a sale share its id, and the ids seen stay in the stream's state
without a watermark, on disk, so no row is dropped however late its file
arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadra.functions.money import money_sum
from cuadra.operators import layout
from cuadra.plans.sales import VENTAS_COLUMNS, YEARS
from cuadra.sources.schemas import VENTAS
from cuadra.streaming.state import state_on_disk


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed under ``source`` (a folder or a file pattern) as a stream with the declared schema."""
    reader = spark.readStream.schema(VENTAS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """The first row of each sale id over all micro-batches."""
    return stream.dropDuplicates(["id"])


def ingest_partitioned(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str,
                       available_now: bool = True, years=YEARS) -> list[StreamingQuery]:
    """Stream distinct sales into the yearly (and monthly) partitioned table; other years to quarantine.

    Both sinks are file sinks with their own checkpoints, so a restart
    resumes from the last committed micro-batch without losing or repeating
    rows.
    """
    rows = distinct_arrivals(stream)
    routed = layout.route_by_range(rows, "fecha_venta", layout.year_bounds(years), "anio") \
        .withColumn("mes", F.month("fecha_venta"))
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    with state_on_disk(stream.sparkSession):
        return _start_sinks(routed, table_path, quarantine_path, checkpoint_dir, trig)


def _start_sinks(routed: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str, trig: dict) -> list[StreamingQuery]:
    good = (routed.filter(F.col("anio").isNotNull()).select(*VENTAS_COLUMNS, "anio", "mes").writeStream
            .format("parquet").partitionBy("anio", "mes").option("path", table_path)
            .option("checkpointLocation", f"{checkpoint_dir}/tabla").trigger(**trig).start())
    bad = (routed.filter(F.col("anio").isNull()).select(*VENTAS_COLUMNS).writeStream
           .format("parquet").option("path", quarantine_path)
           .option("checkpointLocation", f"{checkpoint_dir}/rechazadas").trigger(**trig).start())
    return [good, bad]


def ingest_report(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """Rows written per year, and the quarantined rows under ``anio`` null."""
    table = spark.read.parquet(table_path).groupBy(F.col("anio").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("filas"))
    rejected = spark.read.schema(VENTAS).parquet(quarantine_path).agg(F.count(F.lit(1)).alias("filas")) \
        .filter(F.col("filas") > 0).select(F.lit(None).cast("int").alias("anio"), "filas")
    return table.unionByName(rejected)


def branch_day_totals(stream: DataFrame) -> DataFrame:
    """Running rows and amount per branch and sale day over distinct arrivals.

    The grouping keys hold no event time, so every branch-day stays in the
    state and a row recorded 400 days late still updates its day; the state
    is bounded by branches x calendar days, not by rows.
    """
    rows = distinct_arrivals(stream)
    return rows.groupBy("sucursal_id", "fecha_venta").agg(
        F.count(F.lit(1)).alias("ventas"), money_sum("total").alias("importe"))


def keep_totals_table(totals: DataFrame, table_path: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Write the complete totals as a new version per micro-batch (``v=<batch>``).

    Rewriting a batch's version on replay is idempotent, so a restart after
    a stop leaves exactly one version per committed batch.
    """
    def write_version(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{table_path}/v={batch_id:010d}")

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    with state_on_disk(totals.sparkSession):
        return (totals.writeStream.outputMode("complete").foreachBatch(write_version)
                .option("checkpointLocation", checkpoint_dir).trigger(**trig).start())


def latest_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of the totals table."""
    t = spark.read.parquet(table_path)
    newest = t.agg(F.max("v").alias("_v"))
    return t.join(F.broadcast(newest), F.col("v") == F.col("_v"), "left_semi").drop("v")


# -- jobs over a folder of tables -------------------------------------------------------------------------

def _feed(base_dir: str) -> str:
    return f"{base_dir}/ventas.parquet*"


def run_stream_sales_partitioned_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    from cuadra.session import run_dir
    out = run_dir(spark, "stream_sales_partitioned_ingest")
    for q in ingest_partitioned(sales_stream(spark, _feed(base_dir)), f"{out}/ventas_particionada",
                                f"{out}/rechazadas", f"{out}/checkpoints"):
        q.awaitTermination()
    return ingest_report(spark, f"{out}/ventas_particionada", f"{out}/rechazadas")


STREAM_SALES_PARTITIONED_INGEST_SQL = """
SELECT CASE WHEN fecha_venta >= DATE '2020-01-01' AND fecha_venta < DATE '2025-01-01'
            THEN CAST(year(fecha_venta) AS INTEGER) END AS anio, count(*) AS filas
FROM (SELECT DISTINCT * FROM ventas) GROUP BY 1
"""


def run_stream_branch_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    from cuadra.session import run_dir
    out = run_dir(spark, "stream_branch_daily_totals")
    keep_totals_table(branch_day_totals(sales_stream(spark, _feed(base_dir))), f"{out}/totales",
                      f"{out}/checkpoint").awaitTermination()
    return latest_totals(spark, f"{out}/totales")


STREAM_BRANCH_DAILY_TOTALS_SQL = """
SELECT sucursal_id, fecha_venta, count(*) AS ventas, CAST(sum(total) AS DECIMAL(38,2)) AS importe
FROM (SELECT DISTINCT * FROM ventas) GROUP BY 1, 2
"""
