"""Order fulfilment against product stock, serially in order id order.

An order awaiting fulfilment is confirmed when it has lines, every line is
complete and every product it needs still has the stock after the orders
confirmed before it; otherwise it is rejected whole and takes nothing.

Decisions are taken in rounds, each over the orders still open.  What is left
of a product for an order lies between its stock after the earlier orders
that are confirmed, and that after the open ones as well.  An order that asks
for more than the first is rejected, and one whose lines all fit into the
second is confirmed.  The first open order is always decided, so the rounds
end, with the result of serial order.  Each round is written out to cut the
lineage.

Every table here grows with the orders.  Joins therefore shuffle both sides
(the hint ``merge``): Spark takes the size of a compressed file for that of its
rows and would send large tables through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.money import fitting, line_amount, money_sum
from cuadra.functions.text import equals_clean
from cuadra.operators import mutate
from cuadra.session import run_dir
from cuadra.sources.tables import distinct_rows, read_table


def fulfil_orders(productos: DataFrame, pedidos: DataFrame, detalle: DataFrame, workdir: str,
                  status: str = "Procesando", max_rounds: int | None = None):
    """Confirm orders in ``status`` against stock.  Returns ``(result, products, orders, lines, rounds)``."""
    spark = pedidos.sparkSession
    orders = distinct_rows(pedidos).filter(equals_clean("estado", status)).select("pedido_id").hint("merge")
    products = distinct_rows(productos).select("producto_id", "stock").hint("merge")
    lines = distinct_rows(detalle).join(orders, "pedido_id", "left_semi").join(
        products.withColumn("_known", F.lit(True)), "producto_id", "left")
    line_ok = ((F.col("cantidad").isNotNull() & (F.col("cantidad") > 0)) & F.col("precio_unitario").isNotNull()
               & F.col("_known").isNotNull() & F.col("stock").isNotNull())
    per_order = lines.groupBy("pedido_id").agg(
        F.bool_and(line_ok).alias("_complete"),
        money_sum(line_amount("cantidad", "precio_unitario")).alias("_total"))
    candidates = orders.join(per_order, "pedido_id", "left").withColumn(
        "_cand", F.coalesce(F.col("_complete"), F.lit(False)))
    candidates.write.parquet(f"{workdir}/orders")
    candidates = spark.read.parquet(f"{workdir}/orders").hint("merge")
    demand = (lines.join(candidates.filter("_cand").select("pedido_id"), "pedido_id", "left_semi")
              .groupBy("pedido_id", "producto_id").agg(F.sum("cantidad").cast("bigint").alias("demanda"), F.first("stock").alias("stock")))
    demand.write.parquet(f"{workdir}/demand")
    demand = spark.read.parquet(f"{workdir}/demand")
    decided, rounds = decide_orders(demand, f"{workdir}/rounds", max_rounds)
    accepted = decided.filter("ok").select("pedido_id", "ok").distinct()
    result = candidates.join(accepted, "pedido_id", "left").select(
        "pedido_id", F.coalesce(F.col("ok"), F.lit(False)).alias("confirmado"),
        F.when(F.coalesce(F.col("ok"), F.lit(False)), F.col("_total")).alias("total"))
    result.write.parquet(f"{workdir}/result")
    result = spark.read.parquet(f"{workdir}/result")
    confirmed = result.filter("confirmado").select("pedido_id").hint("merge")
    taken = (demand.join(confirmed, "pedido_id", "left_semi")
             .select("producto_id", (-F.col("demanda")).alias("delta")))
    new_products = mutate.apply_deltas(distinct_rows(productos), taken, ["producto_id"], "stock")
    res = result.select("pedido_id", F.col("confirmado").alias("_c"), F.col("total").alias("_t")).hint("merge")
    new_orders = mutate.update_where(
        distinct_rows(pedidos).join(res, "pedido_id", "left"), F.col("_c"),
        {"estado": F.lit("CONFIRMADO"), "total": fitting("_t", "total", pedidos.schema["total"].dataType)},
    ).select(*pedidos.columns)
    subtotals = distinct_rows(detalle).join(confirmed, "pedido_id", "left_semi").withColumn(
        "subtotal", line_amount("cantidad", "precio_unitario"))
    return result, new_products, new_orders, subtotals, rounds


def decide_orders(demand: DataFrame, path: str, max_rounds: int | None = None) -> tuple[DataFrame, int]:
    """Whether each order gets all it asks for (``ok``) when they are served by ascending id, and the number of rounds.

    ``demand`` has one row for each order and product: ``pedido_id``,
    ``producto_id``, ``demanda`` and the product's ``stock``.  The decisions
    have a row for each of these and round in which the order was open; ``ok``
    is null in all but the last.
    """
    spark = demand.sparkSession
    earlier = Window.partitionBy("producto_id").orderBy("pedido_id").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("pedido_id")

    def asked(by: Column) -> Column:
        return F.coalesce(F.sum(F.when(by, F.col("demanda"))).over(earlier), F.lit(0))

    ok, left = F.col("ok"), F.col("queda")
    now = demand.select("pedido_id", "producto_id", "demanda", F.col("stock").cast("bigint").alias("queda"),
                        F.lit(None).cast("boolean").alias("ok"))
    schema, rounds = now.schema, 0
    while rounds == 0 or not now.filter(ok.isNull()).isEmpty():
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"orders still open after {max_rounds} rounds")
        weighed = now.withColumns({"queda": left - asked(ok), "_abiertos": asked(ok.isNull())}).filter(ok.isNull())
        weighed.withColumn("ok", F.when(F.bool_or(F.col("demanda") > left).over(order), F.lit(False)).when(
            F.bool_and(F.col("demanda") <= left - F.col("_abiertos")).over(order), F.lit(True))) \
            .drop("_abiertos").write.parquet(f"{path}/round={rounds}")
        # those rejected take nothing and are left out from here on
        now = spark.read.schema(schema).parquet(f"{path}/round={rounds}").filter(ok.isNull() | ok)
    return spark.read.schema(schema).parquet(path), rounds


def run_fulfil_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "fulfil_orders")
    result, products, orders, lines, _ = fulfil_orders(
        read_table(spark, base_dir, "productos"), read_table(spark, base_dir, "pedidos"),
        read_table(spark, base_dir, "detalle_pedidos"), out)
    products.write.parquet(f"{out}/productos")
    orders.write.parquet(f"{out}/pedidos")
    lines.write.parquet(f"{out}/detalle_pedidos")
    return result



def stock_shortage_report(productos: DataFrame, pedidos: DataFrame, detalle: DataFrame, status: str = "Procesando") -> DataFrame:
    """Per product: the orders in ``status`` that ask for it, the units they need, and the units that stock lacks."""
    waiting = distinct_rows(pedidos.filter(equals_clean("estado", status)).select("pedido_id"))
    lines = distinct_rows(detalle.filter("cantidad > 0").select("detalle_id", "pedido_id", "producto_id", "cantidad"))
    demand = lines.join(waiting, "pedido_id", "left_semi").groupBy("producto_id", "pedido_id").agg(F.sum("cantidad").alias("n")) \
        .groupBy("producto_id").agg(F.count(F.lit(1)).alias("pedidos"), F.sum("n").alias("demanda"))
    products = distinct_rows(productos).select("producto_id", "nombre_producto", "stock")
    lacking = F.greatest(F.col("demanda") - F.coalesce("stock", F.lit(0)), F.lit(0).cast("bigint"))
    return products.join(demand, "producto_id").select(
        "producto_id", "nombre_producto", "stock", "pedidos", "demanda", lacking.alias("faltante"))


STOCK_SHORTAGE_REPORT_SQL = """
SELECT p.producto_id, p.nombre_producto, p.stock, count(DISTINCT l.pedido_id) AS pedidos,
       CAST(sum(l.cantidad) AS BIGINT) AS demanda,
       CAST(greatest(sum(l.cantidad) - coalesce(p.stock, 0), 0) AS BIGINT) AS faltante
FROM (SELECT DISTINCT * FROM detalle_pedidos) l
JOIN (SELECT DISTINCT * FROM productos) p ON p.producto_id = l.producto_id
WHERE l.cantidad > 0 AND l.pedido_id IN (SELECT pedido_id FROM pedidos WHERE lower(trim(estado)) = 'procesando')
GROUP BY 1, 2, 3
"""


def run_stock_shortage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_shortage_report(*(read_table(spark, base_dir, t) for t in ("productos", "pedidos", "detalle_pedidos")))
