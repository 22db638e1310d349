"""Sales-fact reports and the flat, yearly-partitioned and hybrid layouts of the fact.

Exact repeated rows of the fact count once.  Reports over a date range get
the derived partition predicates when they run on a partitioned copy, so the
same code answers from the flat and the partitioned table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.dates import month_start
from cuadra.functions.money import average_money, money_sum
from cuadra.operators import layout
from cuadra.operators.ranking import distinct_top_k, top_n_per_group
from cuadra.session import run_dir
from cuadra.sources.tables import distinct_rows, read_table, tasks_for

YEARS = (2020, 2021, 2022, 2023, 2024)
VENTAS_COLUMNS = ["id", "fecha_venta", "cliente_id", "producto_id", "cantidad", "precio_unitario", "total",
                  "sucursal_id", "vendedor_id", "created_at"]


def sale_rows(ventas: DataFrame, *columns: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Each sale once, with only ``columns`` shuffled beside its id: rows with the same id are copies.

    With ``by``, sales are dealt out by these columns to as many tasks as
    their number takes, so a task holds few of them whatever the table's size.
    """
    rows = ventas.select("id", *columns)
    return distinct_rows(rows.repartition(tasks_for(ventas), *by) if by else rows)


# -- reports ----------------------------------------------------------------------------------------------

def _between(ventas: DataFrame, desde: dt.date, hasta: dt.date, partitioned: bool):
    """Sales dated in ``[desde, hasta]``; a partitioned copy reads only the folders of that time."""
    if not partitioned:
        return F.col("fecha_venta").between(F.lit(desde), F.lit(hasta))
    return layout.date_partition_filter("fecha_venta", desde, hasta, month_col="mes" if "mes" in ventas.columns else None)


def period_summary(ventas: DataFrame, desde: dt.date = dt.date(2023, 6, 1), hasta: dt.date = dt.date(2023, 8, 31),
                   partitioned: bool = False) -> DataFrame:
    """Count, average total (half up, 2 places) and first and last sale date in ``[desde, hasta]``."""
    rows = sale_rows(ventas.filter(_between(ventas, desde, hasta, partitioned)), "fecha_venta", "total")
    return rows.agg(
        F.count(F.lit(1)).alias("filas"),
        average_money("total").cast(T.DecimalType(16, 2)).alias("promedio_total"),
        F.min("fecha_venta").alias("primera"), F.max("fecha_venta").alias("ultima"))


PERIOD_SUMMARY_SQL = """
SELECT count(*) AS filas, CAST(round(avg(total), 2) AS DECIMAL(16,2)) AS promedio_total,
       min(fecha_venta) AS primera, max(fecha_venta) AS ultima
FROM (SELECT DISTINCT * FROM ventas) WHERE fecha_venta BETWEEN DATE '2023-06-01' AND DATE '2023-08-31'
"""


def customer_recent_sales(ventas: DataFrame, customer: int = 1, since: dt.date = dt.date(2024, 1, 1),
                          k: int = 100, buckets: int | None = None) -> DataFrame:
    """The ``k`` newest sales of ``customer`` since ``since``, newest first, numbered from 1.

    Each task keeps only the rows of its ``k`` best keys before anything is
    shuffled, and copies are dropped among those few rows, so the hot
    customer costs the same as any other.  With ``buckets`` the
    input is the hybrid layout and only the customer's bucket is read.
    """
    cond = (F.col("cliente_id") == F.lit(customer)) & (F.col("fecha_venta") >= F.lit(since))
    if buckets:
        cond = cond & layout.key_bucket_filter("cliente_id", customer, buckets)
    if "anio" in ventas.columns:
        cond = cond & (F.col("anio") >= since.year)
    rows = ventas.filter(cond).select(*VENTAS_COLUMNS)
    top = distinct_top_k(rows, [F.col("fecha_venta").desc(), F.col("id").desc()], k, "posicion")
    return top.select(F.col("posicion").cast("int").alias("posicion"), *VENTAS_COLUMNS)


CUSTOMER_RECENT_SALES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY fecha_venta DESC, id DESC) AS INTEGER) AS posicion, *
  FROM (SELECT DISTINCT * FROM ventas) WHERE cliente_id = 1 AND fecha_venta >= DATE '2024-01-01')
WHERE posicion <= 100
"""


def branch_daily_sales(ventas: DataFrame, dia: dt.date = dt.date(2023, 12, 25), partitioned: bool = False) -> DataFrame:
    """Total sales per branch on ``dia``, highest first."""
    rows = sale_rows(ventas.filter(_between(ventas, dia, dia, partitioned)), "sucursal_id", "total")
    return (rows.groupBy("sucursal_id").agg(money_sum("total").alias("ventas_totales"))
            .orderBy(F.col("ventas_totales").desc(), F.col("sucursal_id").asc()))


BRANCH_DAILY_SALES_SQL = """
SELECT sucursal_id, CAST(sum(total) AS DECIMAL(38,2)) AS ventas_totales
FROM (SELECT DISTINCT * FROM ventas) WHERE fecha_venta = DATE '2023-12-25' GROUP BY sucursal_id
"""


def top_sellers_per_branch(ventas: DataFrame, n: int = 3) -> DataFrame:
    """Per branch and year, the ``n`` sellers with the highest sales amount."""
    per = (sale_rows(ventas.filter(F.col("vendedor_id").isNotNull()), "sucursal_id", "fecha_venta", "vendedor_id", "total")
           .groupBy("sucursal_id", F.year("fecha_venta").alias("anio"), "vendedor_id")
           .agg(money_sum("total").alias("importe"), F.count(F.lit(1)).alias("ventas")))
    ranked = top_n_per_group(per, ["sucursal_id", "anio"],
                             [F.col("importe").desc_nulls_last(), F.col("vendedor_id").asc()], n, "posicion")
    return ranked.select("sucursal_id", F.col("anio").cast("int").alias("anio"),
                         F.col("posicion").cast("int").alias("posicion"), "vendedor_id", "importe", "ventas")


TOP_SELLERS_PER_BRANCH_SQL = """
SELECT sucursal_id, anio, posicion, vendedor_id, importe, ventas FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sucursal_id, anio ORDER BY importe DESC NULLS LAST, vendedor_id)
         AS INTEGER) AS posicion FROM (
    SELECT sucursal_id, CAST(year(fecha_venta) AS INTEGER) AS anio, vendedor_id,
           CAST(sum(total) AS DECIMAL(38,2)) AS importe, count(*) AS ventas
    FROM (SELECT DISTINCT * FROM ventas) WHERE vendedor_id IS NOT NULL GROUP BY 1, 2, 3))
WHERE posicion <= 3
"""


def duplicate_sale_report(ventas: DataFrame) -> DataFrame:
    """Sale ids delivered more than once: copies, distinct variants, first and last load time.

    Rows are first folded into distinct rows with their copy counts (map-side
    combined), then grouped by id.
    """
    variants = ventas.groupBy(*ventas.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (variants.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("copias"), F.count(F.lit(1)).alias("variantes"),
        F.min("created_at").alias("primera_carga"), F.max("created_at").alias("ultima_carga"))
        .filter(F.col("copias") > 1))


DUPLICATE_SALE_REPORT_SQL = """
SELECT id, count(*) AS copias, count(DISTINCT v) AS variantes, min(created_at) AS primera_carga,
       max(created_at) AS ultima_carga
FROM (SELECT *, (id, fecha_venta, cliente_id, producto_id, cantidad, precio_unitario, total, sucursal_id,
                 vendedor_id, created_at)::VARCHAR AS v FROM ventas)
GROUP BY id HAVING count(*) > 1
"""


def monthly_branch_sales(ventas: DataFrame) -> DataFrame:
    """Rows, units, amount and distinct customers per branch and calendar month."""
    rows = sale_rows(ventas, "sucursal_id", "fecha_venta", "cantidad", "total", "cliente_id", by=("id",))
    return rows.groupBy("sucursal_id", month_start("fecha_venta").alias("mes")).agg(
        F.count(F.lit(1)).alias("ventas"), F.sum("cantidad").cast("bigint").alias("unidades"),
        money_sum("total").alias("importe"), F.count_distinct("cliente_id").alias("clientes"))


MONTHLY_BRANCH_SALES_SQL = """
SELECT sucursal_id, CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, count(*) AS ventas,
       CAST(sum(cantidad) AS BIGINT) AS unidades, CAST(sum(total) AS DECIMAL(38,2)) AS importe,
       count(DISTINCT cliente_id) AS clientes
FROM (SELECT DISTINCT * FROM ventas) GROUP BY 1, 2
"""


def customer_yearly_sales(ventas: DataFrame) -> DataFrame:
    """Per customer and year of sale: sales, amount, distinct products and last sale date.

    Sales are dealt out by customer and product, so each task sums up its
    products of the hot customer before the customer's rows meet.
    """
    rows = sale_rows(ventas, "cliente_id", "fecha_venta", "total", "producto_id", by=("cliente_id", "producto_id"))
    return rows.groupBy("cliente_id", F.year("fecha_venta").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("ventas"), money_sum("total").alias("importe"),
        F.count_distinct("producto_id").alias("productos"), F.max("fecha_venta").alias("ultima_venta"))


CUSTOMER_YEARLY_SALES_SQL = """
SELECT cliente_id, CAST(year(fecha_venta) AS INTEGER) AS anio, count(*) AS ventas,
       CAST(sum(total) AS DECIMAL(38,2)) AS importe, count(DISTINCT producto_id) AS productos,
       max(fecha_venta) AS ultima_venta
FROM (SELECT DISTINCT * FROM ventas) GROUP BY 1, 2
"""


def product_customer_reach(ventas: DataFrame) -> DataFrame:
    """Per product: distinct buying customers, sales rows, units and amount."""
    rows = sale_rows(ventas, "producto_id", "cliente_id", "cantidad", "total", by=("producto_id", "cliente_id"))
    return rows.groupBy("producto_id").agg(
        F.count_distinct("cliente_id").alias("clientes_distintos"), F.count(F.lit(1)).alias("ventas"),
        F.sum("cantidad").cast("bigint").alias("unidades"), money_sum("total").alias("importe"))


PRODUCT_CUSTOMER_REACH_SQL = """
SELECT producto_id, count(DISTINCT cliente_id) AS clientes_distintos, count(*) AS ventas,
       CAST(sum(cantidad) AS BIGINT) AS unidades, CAST(sum(total) AS DECIMAL(38,2)) AS importe
FROM (SELECT DISTINCT * FROM ventas) GROUP BY producto_id
"""


# -- layouts ----------------------------------------------------------------------------------------------

def partition_sales_by_year(ventas: DataFrame, years=YEARS) -> DataFrame:
    """Distinct sales tagged with ``anio`` (null outside every yearly partition) and ``mes``."""
    rows = layout.dedup_in_ranges(ventas.select(*VENTAS_COLUMNS), ["fecha_venta", "id"])
    routed = layout.route_by_range(rows, "fecha_venta", layout.year_bounds(years), "anio")
    return routed.withColumn("mes", F.month("fecha_venta"))


def load_partitioned_sales(ventas: DataFrame, table_path: str, quarantine_path: str, years=YEARS,
                           renumber_from: int | None = None) -> DataFrame:
    """Write the yearly (and monthly) partitioned table and its quarantine; report rows per partition.

    With ``renumber_from`` the copy gets new unique ids from that value up,
    increasing with sale date (gaps allowed); otherwise ids are kept.
    Nothing is cached: each write filters on the routing column, which
    depends only on the sale date, so the filter runs before the
    de-duplicating shuffle and each write reads only its own rows.  The
    report reads back the partition and date columns of what was written.
    """
    spark = ventas.sparkSession
    routed = partition_sales_by_year(ventas, years)
    if renumber_from is not None:
        # New unique ids increasing with (fecha_venta, old id).  The local sort fixes the row order
        # inside each range, so a recomputed task assigns the same ids.
        routed = (routed.sortWithinPartitions("fecha_venta", *[c for c in VENTAS_COLUMNS if c != "fecha_venta"])
                  .withColumn("id", F.lit(renumber_from) + F.monotonically_increasing_id()))
    inside = F.col("anio").isNotNull()
    outside = F.col("anio").isNull()
    if sorted(years) == list(range(min(years), max(years) + 1)):
        lo, hi = F.lit(dt.date(min(years), 1, 1)), F.lit(dt.date(max(years) + 1, 1, 1))
        d = F.col("fecha_venta")
        inside = inside & (d >= lo) & (d < hi)
        outside = outside & (d.isNull() | (d < lo) | (d >= hi))
    layout.write_partitioned(routed.filter(inside), table_path, ["anio", "mes"])
    routed.filter(outside).drop("anio", "mes").write.parquet(quarantine_path)
    return partitioned_load_report(spark, table_path, quarantine_path)


def partitioned_load_report(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """Rows and first and last sale date per yearly partition, plus the quarantine under ``anio`` null."""
    table = layout.partition_distribution(spark.read.parquet(table_path).select("anio", "fecha_venta"),
                                          ["anio"], "fecha_venta")
    rejected = (spark.read.parquet(quarantine_path).select("fecha_venta")
                .agg(F.count(F.lit(1)).alias("filas"), F.min("fecha_venta").alias("primera"),
                     F.max("fecha_venta").alias("ultima"))
                .filter(F.col("filas") > 0).select(F.lit(None).cast("int").alias("anio"), "filas", "primera", "ultima"))
    return table.select(F.col("anio").cast("int").alias("anio"), "filas", "primera", "ultima").unionByName(rejected)


SALES_PARTITIONED_LOAD_SQL = """
SELECT CASE WHEN fecha_venta >= DATE '2020-01-01' AND fecha_venta < DATE '2025-01-01'
            THEN CAST(year(fecha_venta) AS INTEGER) END AS anio,
       count(*) AS filas, min(fecha_venta) AS primera, max(fecha_venta) AS ultima
FROM (SELECT DISTINCT * FROM ventas) GROUP BY 1
"""


def hybrid_sales(ventas: DataFrame, year: int = 2024, modulus: int = 4) -> DataFrame:
    """Distinct sales of ``year`` with ``anio`` and ``bucket`` = pmod(cliente_id, modulus)."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = distinct_rows(ventas.select(*VENTAS_COLUMNS)
                         .filter((F.col("fecha_venta") >= F.lit(lo)) & (F.col("fecha_venta") < F.lit(hi))))
    return rows.withColumn("anio", F.lit(year)).withColumn("bucket", layout.bucket_of("cliente_id", modulus))


def load_hybrid_sales(ventas: DataFrame, table_path: str, year: int = 2024, modulus: int = 4) -> DataFrame:
    """Write ``year`` partitioned by year and bucket; report rows and customers per bucket from the written table."""
    layout.write_partitioned(hybrid_sales(ventas, year, modulus), table_path, ["anio", "bucket"])
    written = ventas.sparkSession.read.parquet(table_path).select("bucket", "cliente_id")
    return written.groupBy(F.col("bucket").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("filas"), F.count_distinct("cliente_id").alias("clientes"))


SALES_HYBRID_LOAD_SQL = """
SELECT CAST(((cliente_id % 4) + 4) % 4 AS INTEGER) AS bucket, count(*) AS filas, count(DISTINCT cliente_id) AS clientes
FROM (SELECT DISTINCT * FROM ventas) WHERE fecha_venta >= DATE '2024-01-01' AND fecha_venta < DATE '2025-01-01'
GROUP BY 1
"""


def load_month_partition(ventas: DataFrame, table_path: str, table: str = "ventas_particionada",
                         year: int = 2025, month: int = 1) -> DataFrame:
    """Add partition ``<table>_<yyyy>_<mm>`` and load that month, replacing only that partition."""
    lo, hi = layout.month_bounds(year, month)
    rows = distinct_rows(ventas.select(*VENTAS_COLUMNS)
                         .filter((F.col("fecha_venta") >= F.lit(lo)) & (F.col("fecha_venta") < F.lit(hi))))
    rows = rows.withColumn("anio", F.lit(year)).withColumn("mes", F.lit(month))
    layout.write_partition_dynamic(rows, table_path, ["anio", "mes"])
    name = f"{table}_{year}_{month:02d}"
    written = (ventas.sparkSession.read.parquet(table_path)
               .filter((F.col("anio") == year) & (F.col("mes") == month)).select("fecha_venta"))
    return written.agg(F.count(F.lit(1)).alias("filas")).select(
        F.lit(name).alias("nombre_particion"), F.lit(lo).alias("desde"), F.lit(hi).alias("hasta"), "filas")


MONTH_PARTITION_LOAD_SQL = """
SELECT 'ventas_particionada_2025_01' AS nombre_particion, DATE '2025-01-01' AS desde, DATE '2025-02-01' AS hasta,
       count(*) AS filas
FROM (SELECT DISTINCT * FROM ventas) WHERE fecha_venta >= DATE '2025-01-01' AND fecha_venta < DATE '2025-02-01'
"""


def retention_limit_year(as_of: dt.date, months: int) -> int:
    total = as_of.year * 12 + (as_of.month - 1) - months
    return total // 12


def retention_report(table: DataFrame, as_of: dt.date = dt.date(2025, 3, 31), months: int = 24) -> DataFrame:
    """Yearly partitions older than the year of ``as_of - months``, with their row counts."""
    limit = retention_limit_year(as_of, months)
    return (table.filter(F.col("anio") < F.lit(limit)).groupBy("anio")
            .agg(F.count(F.lit(1)).alias("filas")).select(F.col("anio").cast("int").alias("anio"), "filas"))


SALES_RETENTION_SQL = """
SELECT CAST(year(fecha_venta) AS INTEGER) AS anio, count(*) AS filas
FROM (SELECT DISTINCT * FROM ventas)
WHERE fecha_venta >= DATE '2020-01-01' AND fecha_venta < DATE '2023-01-01' GROUP BY 1
"""


def clustered_copy(ventas: DataFrame, table_path: str) -> None:
    """Write every distinct sale once, laid out by customer then sale date."""
    rows = layout.dedup_in_ranges(ventas.select(*VENTAS_COLUMNS), ["cliente_id", "fecha_venta"])
    rows.sortWithinPartitions("cliente_id", "fecha_venta").write.parquet(table_path)


SALES_CLUSTERED_COPY_SQL = "SELECT DISTINCT * FROM ventas"


def compare_reports(informe: str, copia: str, flat: DataFrame, other: DataFrame, amount: str) -> DataFrame:
    """One row: rows and summed ``amount`` of the report ``other``, and its rows that differ from the report ``flat``."""
    sides = other.withColumn("_s", F.lit(1)).unionByName(flat.withColumn("_s", F.lit(-1)))
    rows = sides.groupBy(*flat.columns).agg(F.sum("_s").alias("_d"), F.count_if(F.col("_s") == 1).alias("_n"))
    return rows.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("filas"),
                    F.sum(F.when(F.col("_n") > 0, F.col(amount) * F.col("_n"))).cast(T.DecimalType(38, 2)).alias("valor"),
                    F.coalesce(F.sum(F.abs("_d")), F.lit(0)).alias("diferencias")).select(
        F.lit(informe).alias("informe"), F.lit(copia).alias("copia"), "filas", "valor", "diferencias")


def flat_partitioned_hybrid_agree(ventas: DataFrame, out: str, years=YEARS, modulus: int = 4) -> DataFrame:
    """Write flat, yearly partitioned and hybrid copies under ``out``, run three reports on each and compare them."""
    spark = ventas.sparkSession
    load_partitioned_sales(ventas, f"{out}/particionada", f"{out}/rechazadas", years)
    table = spark.read.parquet(f"{out}/particionada")
    table.select(*VENTAS_COLUMNS).write.parquet(f"{out}/plana")
    layout.write_partitioned(table.drop("mes").withColumn("bucket", layout.bucket_of("cliente_id", modulus)),
                             f"{out}/hibrida", ["anio", "bucket"])
    copies = {c: spark.read.parquet(f"{out}/{c}") for c in ("plana", "particionada", "hibrida")}
    reports = {
        ("periodo", "promedio_total"): lambda c: period_summary(copies[c], partitioned=c != "plana"),
        ("sucursal_dia", "ventas_totales"): lambda c: branch_daily_sales(copies[c], partitioned=c != "plana"),
        ("cliente", "total"): lambda c: customer_recent_sales(copies[c], buckets=modulus if c == "hibrida" else None),
    }
    rows = [compare_reports(name, c, report("plana"), report(c), amount) for (name, amount), report in reports.items() for c in copies]
    return reduce(DataFrame.unionByName, rows)


FLAT_PARTITIONED_HYBRID_AGREE_SQL = """
WITH v AS (SELECT DISTINCT * FROM ventas WHERE fecha_venta BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'),
r AS (
  SELECT 'periodo' AS informe, CAST(1 AS BIGINT) AS filas, CAST(round(avg(total), 2) AS DECIMAL(38,2)) AS valor
  FROM v WHERE fecha_venta BETWEEN DATE '2023-06-01' AND DATE '2023-08-31'
  UNION ALL SELECT 'sucursal_dia', count(DISTINCT sucursal_id), sum(total) FROM v WHERE fecha_venta = DATE '2023-12-25'
  UNION ALL SELECT 'cliente', count(*), sum(total) FROM (
    SELECT total FROM v WHERE cliente_id = 1 AND fecha_venta >= DATE '2024-01-01' ORDER BY fecha_venta DESC, id DESC LIMIT 100))
SELECT informe, copia, filas, valor, CAST(0 AS BIGINT) AS diferencias
FROM r, (VALUES ('plana'), ('particionada'), ('hibrida')) AS c(copia)
"""


# -- jobs over a folder of tables -------------------------------------------------------------------------

def _ventas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ventas")


def run_period_summary(spark, base_dir):
    return period_summary(_ventas(spark, base_dir))


def run_customer_recent_sales(spark, base_dir):
    return customer_recent_sales(_ventas(spark, base_dir))


def run_branch_daily_sales(spark, base_dir):
    return branch_daily_sales(_ventas(spark, base_dir))


def run_top_sellers_per_branch(spark, base_dir):
    return top_sellers_per_branch(_ventas(spark, base_dir))


def run_duplicate_sale_report(spark, base_dir):
    return duplicate_sale_report(_ventas(spark, base_dir))


def run_monthly_branch_sales(spark, base_dir):
    return monthly_branch_sales(_ventas(spark, base_dir))


def run_customer_yearly_sales(spark, base_dir):
    return customer_yearly_sales(_ventas(spark, base_dir))


def run_product_customer_reach(spark, base_dir):
    return product_customer_reach(_ventas(spark, base_dir))


def _partitioned_table(spark, base_dir, job):
    out = run_dir(spark, job)
    report = load_partitioned_sales(_ventas(spark, base_dir), f"{out}/ventas_particionada", f"{out}/rechazadas")
    return out, report


def run_sales_partitioned_load(spark, base_dir):
    out, report = _partitioned_table(spark, base_dir, "sales_partitioned_load")
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def run_sales_hybrid_load(spark, base_dir):
    out = run_dir(spark, "sales_hybrid_load")
    report = load_hybrid_sales(_ventas(spark, base_dir), f"{out}/ventas_hibrida")
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def run_month_partition_load(spark, base_dir):
    """Load one month into a table of monthly partitions; no other month is read or written."""
    out = run_dir(spark, "month_partition_load")
    report = load_month_partition(_ventas(spark, base_dir), f"{out}/ventas_particionada")
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def run_sales_retention(spark, base_dir, as_of: dt.date = dt.date(2025, 3, 31), months: int = 24):
    """Build the partitioned table in a new run folder, then drop its expired year folders."""
    out, _ = _partitioned_table(spark, base_dir, "sales_retention")
    return drop_expired_years(spark, out, as_of, months)


def drop_expired_years(spark: SparkSession, out: str, as_of: dt.date, months: int) -> DataFrame:
    """Drop the expired years of the partitioned table that this run wrote to its folder ``out``; report them."""
    table_path = f"{out}/ventas_particionada"
    retention_report(spark.read.parquet(table_path), as_of, months).write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    for row in report.select("anio").collect():
        layout.remove_own_dir(spark, f"{table_path}/anio={row['anio']}")
    return report


def run_partition_footprint(spark, base_dir):
    out, _ = _partitioned_table(spark, base_dir, "partition_footprint")
    return layout.partition_footprint(spark, f"{out}/ventas_particionada", "anio", range(2019, 2026))


def run_flat_partitioned_hybrid_agree(spark, base_dir):
    return flat_partitioned_hybrid_agree(_ventas(spark, base_dir), run_dir(spark, "flat_partitioned_hybrid_agree"))


def run_sales_clustered_copy(spark, base_dir):
    out = run_dir(spark, "sales_clustered_copy")
    clustered_copy(_ventas(spark, base_dir), f"{out}/ventas_cliente")
    return spark.read.parquet(f"{out}/ventas_cliente")
