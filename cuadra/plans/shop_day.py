"""The shop's day as one unit: incoming orders are loaded, waiting ones fulfilled, and all tables change together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.operators import commits
from cuadra.plans.fulfilment import fulfil_orders
from cuadra.plans.loads import append_order_batch, split_orders
from cuadra.session import run_dir
from cuadra.sources.schemas import DETALLE_PEDIDOS, PEDIDOS, PRODUCTOS
from cuadra.sources.tables import distinct_rows, read_tables

STOCK = T.StructType([T.StructField("producto_id", T.LongType()), T.StructField("stock_inicial", T.IntegerType()), T.StructField("pedidos", T.LongType()),
                      T.StructField("vendido", T.LongType()), T.StructField("stock_final", T.LongType())])


def stock_report(productos: DataFrame, confirmed_lines: DataFrame) -> DataFrame:
    """Per product: stock before, confirmed orders that contain it, units they take, and stock after (null if unknown before)."""
    sold = confirmed_lines.groupBy("producto_id").agg(
        F.count_distinct("pedido_id").alias("pedidos"), F.sum("cantidad").cast("long").alias("vendido")).hint("merge")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return productos.select("producto_id", F.col("stock").alias("stock_inicial")).join(sold, "producto_id", "left").select(
        "producto_id", "stock_inicial", number("pedidos").alias("pedidos"), number("vendido").alias("vendido"),
        (F.col("stock_inicial") - number("vendido")).alias("stock_final"))


def shop_day(clientes: DataFrame, batch: DataFrame, lines: DataFrame, store: str, run: str) -> DataFrame:
    """Load a batch of orders with its ``lines`` into a store, fulfil all waiting orders there, and report on stock.

    The store has ``productos``, ``pedidos`` and ``detalle_pedidos``; the day
    replaces them, and adds the rejected orders and their lines with the
    reason and the confirmed lines with their subtotals.  Readers see all of
    it or nothing.  A day that was stopped is repeated under the same ``run``,
    and one that has finished only gives its report again.
    """
    spark = batch.sparkSession
    if not commits.finished(spark, store, run):
        folder = run_dir(spark, "shop_day")
        table = lambda name, schema: commits.read_table(spark, store, name, schema)
        productos, target = table("productos", PRODUCTOS), table("pedidos", PEDIDOS)
        append_order_batch(batch, lines, target, clientes, productos).write.parquet(f"{folder}/lote")
        outcome = spark.read.parquet(f"{folder}/lote")
        loaded = outcome.filter("cargado").select("pedido_id").hint("merge")
        rejected = outcome.filter("not cargado").select("pedido_id", "motivo").hint("merge")
        orders = target.unionByName(batch.join(loaded, "pedido_id", "left_semi"))
        all_lines = table("detalle_pedidos", DETALLE_PEDIDOS).unionByName(lines.join(loaded, "pedido_id", "left_semi"))
        _, new_products, new_orders, confirmed, _ = fulfil_orders(productos, orders, all_lines, f"{folder}/surtido")
        commits.write_tables(spark, store, run, {
            "pedidos_rechazados": batch.join(rejected, "pedido_id"), "detalle_rechazado": lines.join(rejected, "pedido_id"),
            "detalle_confirmado": confirmed, "existencias": stock_report(productos, confirmed)},
            {"productos": new_products, "pedidos": new_orders, "detalle_pedidos": all_lines})
    return commits.read_table(spark, store, "existencias", STOCK, run)


def run_shop_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest orders come in as the day's batch; each product's stock before and after."""
    store = run_dir(spark, "shop_day")
    clientes, productos, pedidos, detalle = read_tables(spark, base_dir, "clientes", "productos", "pedidos", "detalle_pedidos")
    target, target_lines, batch, lines = split_orders(pedidos, detalle)
    commits.write_tables(spark, store, "inicio", {"productos": distinct_rows(productos), "pedidos": target, "detalle_pedidos": target_lines})
    return shop_day(clientes, batch, lines, store, "dia")
