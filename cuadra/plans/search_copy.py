"""A copy of the sales fact for searches by customer, product, day or sale id.

Rows that are close in all four columns share a file, so the least and
greatest values that Parquet keeps for each file rule most of them out,
whichever column is asked for.  Bloom filters rule out files within whose
range a value lies but which don't hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.operators.layout import with_z_value
from cuadra.plans.sales import VENTAS_COLUMNS
from cuadra.session import run_dir
from cuadra.sources.tables import distinct_rows, read_table, tasks_for

SEARCHED = ("id", "cliente_id", "producto_id", "fecha_venta")
#: Least number of files, whatever the table, and rows of a file in a large one.
FILES, ROWS = 256, 2_000_000


def write_search_copy(ventas: DataFrame, path: str, files: int = FILES, rows: int = ROWS) -> None:
    """Write every distinct sale once, in files that each hold a small part of the values of each searched column."""
    sales = distinct_rows(ventas.select(*VENTAS_COLUMNS).repartition(tasks_for(ventas), "id"))
    sales.write.parquet(f"{path}/distintas")
    sales = ventas.sparkSession.read.schema(sales.schema).parquet(f"{path}/distintas")
    files = max(files, -(-sales.count() // rows))
    writer = with_z_value(sales, SEARCHED).repartitionByRange(files, "_z", "id").sortWithinPartitions("_z", "id").drop("_z").write
    for c in SEARCHED:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true").option(
            f"parquet.bloom.filter.expected.ndv#{c}", str(min(rows, 1000 + 2 * sales.count() // files)))
    writer.parquet(f"{path}/copia")


def search_report(copy: DataFrame) -> DataFrame:
    """Per searched column: rows, distinct values, files, and in how many files a value lies on average."""
    path, tasks = F.col("_metadata.file_path"), tasks_for(copy)
    # one row a file: few, and a number is shorter than a path beside every value
    files = copy.select(path.alias("ruta")).distinct().withColumn("archivo", F.row_number().over(Window.orderBy("ruta")))
    rows = copy.select(*SEARCHED, path.alias("ruta")).join(F.broadcast(files), "ruta")

    def places(c: str) -> DataFrame:
        inside = rows.select(c, "archivo").repartition(tasks, c, "archivo").groupBy(c, "archivo").agg(F.count(F.lit(1)).alias("n"))
        values = inside.repartition(tasks, c).groupBy(c).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("archivos"))
        return values.agg(F.sum("n").alias("filas"), F.count(F.lit(1)).alias("valores"), F.avg("archivos").alias("archivos_por_valor")).select(
            F.lit(c).alias("campo"), "*").filter("valores > 0")

    return reduce(DataFrame.unionByName, map(places, SEARCHED)).join(F.broadcast(files.agg(F.count(F.lit(1)).alias("archivos")))).select(
        "campo", "filas", "valores", "archivos", "archivos_por_valor")


def run_sales_search_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the copy for searches, and report how few of its files a value lies in."""
    out = run_dir(spark, "sales_search_copy")
    write_search_copy(read_table(spark, base_dir, "ventas"), out)
    return search_report(spark.read.parquet(f"{out}/copia"))
