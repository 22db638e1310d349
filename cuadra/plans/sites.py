"""Accounts that the sites store apart, and how long each site takes to settle its legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.dates import elapsed_ms
from cuadra.sources.tables import distinct_rows, multi_site_read, read_table

#: The table of accounts that each site stores.
SITE_TABLES = {"Norte": "cuentas_norte", "Centro": "cuentas_centro", "Sur": "cuentas_sur"}


def multi_site_accounts(sites: dict[str, DataFrame]) -> DataFrame:
    """The accounts of all sites as one table; ``sitio`` is the site that stores the row, whatever ``sucursal`` says."""
    return multi_site_read({site: df.drop("sucursal") for site, df in sites.items()}, "sitio").select(
        "sitio", "id", "numero_cuenta", "titular", "saldo", "fecha_creacion", "ultima_modificacion", "version")


MULTI_SITE_ACCOUNTS_SQL = """
SELECT 'Norte' AS sitio, id, numero_cuenta, titular, saldo, fecha_creacion, ultima_modificacion, version FROM cuentas_norte
UNION ALL
SELECT 'Centro', id, numero_cuenta, titular, saldo, fecha_creacion, ultima_modificacion, version FROM cuentas_centro
UNION ALL
SELECT 'Sur', id, numero_cuenta, titular, saldo, fecha_creacion, ultima_modificacion, version FROM cuentas_sur
"""


def reconcile_site_accounts(accounts: DataFrame, cuentas: DataFrame) -> DataFrame:
    """Accounts that are in one of the two books only, or differ in balance or version, with the difference."""
    site = accounts.select("sitio", "id", F.struct("saldo", "version").alias("s"))
    book = cuentas.select(F.col("sucursal").alias("sitio"), "id", F.struct("saldo", "version").alias("c"))
    both = site.join(book, ["sitio", "id"], "full_outer")
    reason = (F.when(F.col("c").isNull(), "falta_en_consolidado").when(F.col("s").isNull(), "falta_en_sitio")
              .when(~F.col("s.saldo").eqNullSafe(F.col("c.saldo")), "saldo")
              .when(~F.col("s.version").eqNullSafe(F.col("c.version")), "version"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0).cast(T.DecimalType(15, 2)))
    return both.select("sitio", "id", reason.alias("motivo"), F.col("s.saldo").alias("saldo_sitio"),
                       F.col("c.saldo").alias("saldo_consolidado"),
                       (amount("s.saldo") - amount("c.saldo")).cast(T.DecimalType(16, 2)).alias("diferencia")).filter("motivo is not null")


RECONCILE_SITE_ACCOUNTS_SQL = f"""
WITH s AS ({MULTI_SITE_ACCOUNTS_SQL})
SELECT * FROM (
  SELECT coalesce(s.sitio, c.sucursal) AS sitio, coalesce(s.id, c.id) AS id,
         CASE WHEN c.id IS NULL THEN 'falta_en_consolidado' WHEN s.id IS NULL THEN 'falta_en_sitio'
              WHEN s.saldo IS DISTINCT FROM c.saldo THEN 'saldo'
              WHEN s.version IS DISTINCT FROM c.version THEN 'version' END AS motivo,
         s.saldo AS saldo_sitio, c.saldo AS saldo_consolidado,
         CAST(coalesce(s.saldo, 0) - coalesce(c.saldo, 0) AS DECIMAL(16,2)) AS diferencia
  FROM s FULL JOIN cuentas c ON s.sitio = c.sucursal AND s.id = c.id)
WHERE motivo IS NOT NULL
"""


def leg_latency_by_site(legs: DataFrame) -> DataFrame:
    """Per site and state: legs, closed legs, and the median, 95 % and longest time from start to final state.

    The quantiles are exact durations that occur.  Legs are first counted per
    duration, so the ordered pass over a site reads each duration once.
    """
    key = ["sucursal", "estado"]
    times = distinct_rows(legs).groupBy(*key, elapsed_ms("timestamp_inicio", "timestamp_final").alias("ms")).agg(
        F.count(F.lit(1)).alias("n"))
    closed = F.when(F.col("ms").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy(*key)
    upto = group.orderBy(F.col("ms").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = times.groupBy(*key).agg(F.sum("n").alias("legs"), F.sum(closed).alias("cerradas"))
    ranked = times.withColumn("upto", F.sum(closed).over(upto)).join(totals, key)
    reached = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("cerradas") * percent, F.col("ms")))
    return ranked.groupBy(*key).agg(
        F.first("legs").alias("legs"), F.first("cerradas").alias("cerradas"), reached(50).alias("mediana_ms"),
        reached(95).alias("p95_ms"), F.max("ms").alias("max_ms"))


LEG_LATENCY_BY_SITE_SQL = """
WITH l AS (SELECT sucursal, estado, (epoch_us(timestamp_final) - epoch_us(timestamp_inicio)) // 1000 AS ms
           FROM (SELECT DISTINCT * FROM transacciones_log))
SELECT sucursal, estado, count(*) AS legs, count(ms) AS cerradas, quantile_disc(ms, 0.5) AS mediana_ms,
       quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM l GROUP BY 1, 2
"""


def run_multi_site_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_site_accounts({site: read_table(spark, base_dir, t) for site, t in SITE_TABLES.items()})


def run_reconcile_site_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_site_accounts(run_multi_site_accounts(spark, base_dir), read_table(spark, base_dir, "cuentas"))


def run_leg_latency_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_latency_by_site(read_table(spark, base_dir, "transacciones_log"))
