"""Shop reports over customers, orders, order lines and products.

Every report reads the current version of each customer (the row delivered
last) and counts exact repeated rows of the other tables once.  City and
status are compared trimmed and case-insensitive; names are returned as
stored.  Each ``*_SQL`` constant states the same report in plain SQL over
tables named like the inputs, for checking the DataFrame plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.dates import month_start
from cuadra.functions.money import fitting, line_amount, money_sum
from cuadra.functions.text import clean_key, equals_clean
from cuadra.operators.ranking import global_rank, top_n_per_group
from cuadra.sources.tables import current_customers, distinct_rows, read_tables

DEFAULT_CITY = "Chiclayo"


def _customers_of_city(clientes: DataFrame, city: str) -> DataFrame:
    return current_customers(clientes).filter(equals_clean("ciudad", city))


def top_products_city_month(clientes: DataFrame, pedidos: DataFrame, detalle: DataFrame, productos: DataFrame,
                            since: dt.date = dt.date(2024, 1, 1), status: str = "Completado", n: int = 3) -> DataFrame:
    """Per city and month, the ``n`` product names with the highest revenue of orders in ``status``.

    Products are grouped by name, so ids sharing a name merge.  Ties go to
    the smaller name; ``clientes_unicos`` counts distinct buyers.
    """
    orders = (distinct_rows(pedidos)
              .filter((F.col("fecha_pedido") >= F.lit(since)) & equals_clean("estado", status))
              .select("pedido_id", "cliente_id", "fecha_pedido"))
    customers = current_customers(clientes).select("cliente_id", clean_key("ciudad").alias("ciudad"))
    lines = distinct_rows(detalle).select("pedido_id", "producto_id", "cantidad", "precio_unitario")
    products = distinct_rows(productos).select("producto_id", "nombre_producto")
    joined = (orders.join(customers, "cliente_id")
              .join(lines, "pedido_id")
              .join(products, "producto_id"))
    grouped = joined.groupBy("ciudad", "nombre_producto", month_start("fecha_pedido").alias("mes")).agg(
        money_sum(line_amount("cantidad", "precio_unitario")).alias("total_ventas"),
        F.count_distinct("cliente_id").alias("clientes_unicos"),
    )
    ranked = top_n_per_group(
        grouped, ["ciudad", "mes"],
        [F.col("total_ventas").desc_nulls_last(), F.col("nombre_producto").asc_nulls_last()], n, "rank_ventas")
    return ranked.select(
        "ciudad", "mes", F.col("rank_ventas").cast(T.IntegerType()).alias("rank_ventas"), "nombre_producto",
        "total_ventas", "clientes_unicos",
    ).orderBy("ciudad", "mes", "rank_ventas")


TOP_PRODUCTS_CITY_MONTH_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
), o AS (SELECT DISTINCT * FROM pedidos), l AS (SELECT DISTINCT * FROM detalle_pedidos),
p AS (SELECT DISTINCT * FROM productos),
g AS (
  SELECT lower(trim(c.ciudad)) AS ciudad, p.nombre_producto, CAST(date_trunc('month', o.fecha_pedido) AS DATE) AS mes,
         CAST(sum(l.cantidad * l.precio_unitario) AS DECIMAL(38,2)) AS total_ventas,
         count(DISTINCT o.cliente_id) AS clientes_unicos
  FROM o JOIN cur c ON o.cliente_id = c.cliente_id JOIN l ON l.pedido_id = o.pedido_id
       JOIN p ON p.producto_id = l.producto_id
  WHERE o.fecha_pedido >= DATE '2024-01-01' AND lower(trim(o.estado)) = 'completado'
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ciudad, mes ORDER BY total_ventas DESC NULLS LAST,
         nombre_producto ASC NULLS LAST) AS INTEGER) AS rank_ventas FROM g
)
SELECT ciudad, mes, rank_ventas, nombre_producto, total_ventas, clientes_unicos FROM r WHERE rank_ventas <= 3
"""


def orders_per_customer(clientes: DataFrame, pedidos: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Orders of every current customer of ``city``; customers without orders get 0."""
    customers = _customers_of_city(clientes, city).select("cliente_id", "nombre")
    counts = (distinct_rows(pedidos).filter(F.col("cliente_id").isNotNull())
              .groupBy("cliente_id").agg(F.count_distinct("pedido_id").alias("total_pedidos")))
    return (customers.join(counts, "cliente_id", "left")
            .select("cliente_id", "nombre", F.coalesce("total_pedidos", F.lit(0)).cast("bigint").alias("total_pedidos")))


ORDERS_PER_CUSTOMER_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT c.cliente_id, c.nombre, count(DISTINCT p.pedido_id) AS total_pedidos
FROM cur c LEFT JOIN pedidos p ON p.cliente_id = c.cliente_id
WHERE lower(trim(c.ciudad)) = 'chiclayo'
GROUP BY c.cliente_id, c.nombre
"""


def active_customers(clientes: DataFrame, city: str = DEFAULT_CITY, since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Active current customers of ``city`` registered strictly after ``since``."""
    return (_customers_of_city(clientes, city)
            .filter(F.coalesce(F.col("activo"), F.lit(False)) & (F.col("fecha_registro") > F.lit(since)))
            .select("cliente_id", "nombre", "email"))


ACTIVE_CUSTOMERS_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT cliente_id, nombre, email FROM cur
WHERE lower(trim(ciudad)) = 'chiclayo' AND activo AND fecha_registro > DATE '2024-01-01'
"""


def order_line_report(clientes: DataFrame, pedidos: DataFrame, detalle: DataFrame, productos: DataFrame,
                      city: str = DEFAULT_CITY, since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Every line of ``city``'s orders since ``since``: customer name, order total, product name."""
    customers = _customers_of_city(clientes, city).select("cliente_id", "nombre")
    orders = (distinct_rows(pedidos).filter(F.col("fecha_pedido") >= F.lit(since))
              .select("pedido_id", "cliente_id", "total"))
    lines = distinct_rows(detalle).select("detalle_id", "pedido_id", "producto_id")
    products = distinct_rows(productos).select("producto_id", "nombre_producto")
    return (lines.join(orders, "pedido_id").join(customers, "cliente_id").join(products, "producto_id")
            .select("detalle_id", "nombre", "total", "nombre_producto"))


ORDER_LINE_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT DISTINCT l.detalle_id, c.nombre, o.total, p.nombre_producto
FROM (SELECT DISTINCT * FROM detalle_pedidos) l
JOIN (SELECT DISTINCT * FROM pedidos) o ON o.pedido_id = l.pedido_id
JOIN cur c ON c.cliente_id = o.cliente_id
JOIN (SELECT DISTINCT * FROM productos) p ON p.producto_id = l.producto_id
WHERE lower(trim(c.ciudad)) = 'chiclayo' AND o.fecha_pedido >= DATE '2025-01-01'
"""


JOIN_HINTS = ("broadcast", "shuffle_hash", "merge", "shuffle_replicate_nl")


def order_line_enriched(clientes: DataFrame, pedidos: DataFrame, detalle: DataFrame, productos: DataFrame,
                        join_hint: str | None = None) -> DataFrame:
    """One wide row per order line with its order, customer and product.

    ``join_hint`` forces one join strategy for the three joins (one of
    ``JOIN_HINTS``); every strategy returns the same rows.  Without it
    Spark chooses, and adaptive execution broadcasts a side whose measured
    size is under the broadcast threshold.  The nested-loop strategy is
    quadratic and only suits small inputs.
    """
    customers = current_customers(clientes).select("cliente_id", "ciudad")
    orders = distinct_rows(pedidos).select("pedido_id", "cliente_id", "fecha_pedido", "estado", "total")
    lines = distinct_rows(detalle)
    products = distinct_rows(productos).select("producto_id", "nombre_producto", "categoria")
    if join_hint:
        if join_hint not in JOIN_HINTS:
            raise ValueError(f"unknown join strategy {join_hint!r}")
        orders, customers, products = (orders.hint(join_hint), customers.hint(join_hint), products.hint(join_hint))
    return (lines.join(orders, "pedido_id").join(customers, "cliente_id").join(products, "producto_id")
            .select("detalle_id", "pedido_id", "producto_id", "cantidad", "precio_unitario", "fecha_pedido",
                    "estado", "total", "cliente_id", "ciudad", "nombre_producto", "categoria",
                    line_amount("cantidad", "precio_unitario").cast(T.DecimalType(21, 2)).alias("importe")))


ORDER_LINE_ENRICHED_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT DISTINCT l.detalle_id, l.pedido_id, l.producto_id, l.cantidad, l.precio_unitario, o.fecha_pedido, o.estado,
       o.total, c.cliente_id, c.ciudad, p.nombre_producto, p.categoria,
       CAST(l.cantidad * l.precio_unitario AS DECIMAL(21,2)) AS importe
FROM (SELECT DISTINCT * FROM detalle_pedidos) l
JOIN (SELECT DISTINCT * FROM pedidos) o ON o.pedido_id = l.pedido_id
JOIN cur c ON c.cliente_id = o.cliente_id
JOIN (SELECT DISTINCT * FROM productos) p ON p.producto_id = l.producto_id
"""


def customers_per_city(clientes: DataFrame) -> DataFrame:
    """Current customers and active ones per cleaned city name."""
    return (current_customers(clientes).groupBy(clean_key("ciudad").alias("ciudad"))
            .agg(F.count(F.lit(1)).alias("clientes"), F.count_if(F.col("activo")).alias("activos")))


CUSTOMERS_PER_CITY_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT lower(trim(ciudad)) AS ciudad, count(*) AS clientes, count(*) FILTER (WHERE activo) AS activos
FROM cur GROUP BY 1
"""


def big_order_customers(clientes: DataFrame, pedidos: DataFrame, min_total: float = 500) -> DataFrame:
    """Current customers with an order whose recorded total is above ``min_total`` (a semi join)."""
    big = pedidos.filter(F.col("total") > F.lit(min_total)).select("cliente_id")
    return current_customers(clientes).join(big, "cliente_id", "left_semi").select("cliente_id", "nombre")


def big_order_customers_exists(clientes: DataFrame, pedidos: DataFrame, min_total: float = 500) -> DataFrame:
    """The same customers written as a correlated ``EXISTS`` in Spark SQL; Catalyst turns it into the same semi join."""
    spark = clientes.sparkSession
    cur = f"cur_{abs(hash((id(clientes), id(pedidos))))}"
    ped = f"ped_{abs(hash((id(pedidos), id(clientes))))}"
    current_customers(clientes).createOrReplaceTempView(cur)
    pedidos.createOrReplaceTempView(ped)
    return spark.sql(f"SELECT cliente_id, nombre FROM {cur} c WHERE EXISTS "
                     f"(SELECT 1 FROM {ped} p WHERE p.cliente_id = c.cliente_id AND p.total > {float(min_total)})")


BIG_ORDER_CUSTOMERS_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT cliente_id, nombre FROM cur c
WHERE EXISTS (SELECT 1 FROM pedidos p WHERE p.cliente_id = c.cliente_id AND p.total > 500)
"""


def customer_spend_ranking(clientes: DataFrame, pedidos: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Rank ``city``'s customers with orders by summed recorded totals; ties share a rank."""
    customers = _customers_of_city(clientes, city).select("cliente_id", "nombre")
    spend = (distinct_rows(pedidos).select("pedido_id", "cliente_id", "total")
             .groupBy("cliente_id").agg(money_sum("total").alias("total_compras")))
    joined = customers.join(spend, "cliente_id")
    return global_rank(joined, "total_compras", "ranking").select("cliente_id", "nombre", "total_compras", "ranking")


CUSTOMER_SPEND_RANKING_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
), s AS (
  SELECT c.cliente_id, c.nombre, CAST(sum(o.total) AS DECIMAL(38,2)) AS total_compras
  FROM cur c JOIN (SELECT DISTINCT * FROM pedidos) o ON o.cliente_id = c.cliente_id
  WHERE lower(trim(c.ciudad)) = 'chiclayo'
  GROUP BY c.cliente_id, c.nombre
)
SELECT cliente_id, nombre, total_compras,
       CAST(rank() OVER (ORDER BY total_compras DESC NULLS LAST) AS INTEGER) AS ranking FROM s
"""


def order_totals_from_lines(pedidos: DataFrame, detalle: DataFrame) -> DataFrame:
    """Each order's recorded total beside the total recomputed from its lines."""
    orders = distinct_rows(pedidos).select("pedido_id", F.col("total").alias("total_registrado"))
    sums = (distinct_rows(detalle).groupBy("pedido_id")
            .agg(money_sum(line_amount("cantidad", "precio_unitario")).alias("total_lineas")))
    return orders.join(sums, "pedido_id", "left").select("pedido_id", "total_registrado", "total_lineas")


def order_snapshot_with_line_totals(pedidos: DataFrame, totals: DataFrame) -> DataFrame:
    """The order table with ``total`` replaced by the total of its lines."""
    t = totals.select("pedido_id", "total_lineas")
    return (distinct_rows(pedidos).join(t, "pedido_id", "left")
            .withColumn("total", fitting("total_lineas", "total", pedidos.schema["total"].dataType)).drop("total_lineas"))


ORDER_TOTALS_FROM_LINES_SQL = """
SELECT o.pedido_id, o.total AS total_registrado, CAST(s.t AS DECIMAL(38,2)) AS total_lineas
FROM (SELECT DISTINCT * FROM pedidos) o
LEFT JOIN (SELECT pedido_id, sum(cantidad * precio_unitario) AS t FROM (SELECT DISTINCT * FROM detalle_pedidos)
           GROUP BY pedido_id) s ON s.pedido_id = o.pedido_id
"""


def monthly_revenue_by_category(pedidos: DataFrame, detalle: DataFrame, productos: DataFrame) -> DataFrame:
    """Revenue, lines and orders per product category and order month."""
    orders = distinct_rows(pedidos).select("pedido_id", month_start("fecha_pedido").alias("mes"))
    lines = distinct_rows(detalle).select("detalle_id", "pedido_id", "producto_id", "cantidad", "precio_unitario")
    products = distinct_rows(productos).select("producto_id", "categoria")
    joined = lines.join(orders, "pedido_id").join(products, "producto_id")
    return joined.groupBy("categoria", "mes").agg(
        money_sum(line_amount("cantidad", "precio_unitario")).alias("ingresos"),
        F.count(F.lit(1)).alias("lineas"),
        F.count_distinct("pedido_id").alias("pedidos"),
    )


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT p.categoria, CAST(date_trunc('month', o.fecha_pedido) AS DATE) AS mes,
       CAST(sum(l.cantidad * l.precio_unitario) AS DECIMAL(38,2)) AS ingresos,
       count(*) AS lineas, count(DISTINCT l.pedido_id) AS pedidos
FROM (SELECT DISTINCT * FROM detalle_pedidos) l
JOIN (SELECT DISTINCT * FROM pedidos) o ON o.pedido_id = l.pedido_id
JOIN (SELECT DISTINCT * FROM productos) p ON p.producto_id = l.producto_id
GROUP BY 1, 2
"""


def customer_lifetime_summary(clientes: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Per current customer: orders, summed totals, first and last order date."""
    customers = current_customers(clientes).select("cliente_id", "ciudad")
    per = (distinct_rows(pedidos).filter(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.count_distinct("pedido_id").alias("pedidos"), money_sum("total").alias("gasto"),
        F.min("fecha_pedido").alias("primer_pedido"), F.max("fecha_pedido").alias("ultimo_pedido")))
    return customers.join(per, "cliente_id", "left").select(
        "cliente_id", "ciudad", F.coalesce("pedidos", F.lit(0)).cast("bigint").alias("pedidos"), "gasto",
        "primer_pedido", "ultimo_pedido")


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT c.cliente_id, c.ciudad, count(DISTINCT o.pedido_id) AS pedidos, CAST(sum(o.total) AS DECIMAL(38,2)) AS gasto,
       min(o.fecha_pedido) AS primer_pedido, max(o.fecha_pedido) AS ultimo_pedido
FROM cur c LEFT JOIN (SELECT DISTINCT * FROM pedidos) o ON o.cliente_id = c.cliente_id
GROUP BY c.cliente_id, c.ciudad
"""


def newest_orders_per_customer(pedidos: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest orders of every customer, numbered from 1."""
    orders = distinct_rows(pedidos).filter(F.col("cliente_id").isNotNull())
    ranked = top_n_per_group(orders, ["cliente_id"],
                             [F.col("fecha_pedido").desc(), F.col("pedido_id").desc()], n, "posicion")
    return ranked.select("cliente_id", F.col("posicion").cast(T.IntegerType()).alias("posicion"), "pedido_id",
                         "fecha_pedido", "total", "estado")


NEWEST_ORDERS_PER_CUSTOMER_SQL = """
SELECT cliente_id, posicion, pedido_id, fecha_pedido, total, estado FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_pedido DESC, pedido_id DESC) AS INTEGER)
         AS posicion
  FROM (SELECT DISTINCT * FROM pedidos) WHERE cliente_id IS NOT NULL)
WHERE posicion <= 3
"""


def approx_unique_customers_city_month(clientes: DataFrame, pedidos: DataFrame, since: dt.date = dt.date(2024, 1, 1),
                                       status: str = "Completado", lg_k: int = 14) -> DataFrame:
    """Distinct buyers per city and month, estimated with a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small and a
    2**``lg_k``-slot estimate past that (about 0.8 % standard error at 14).
    """
    orders = (distinct_rows(pedidos)
              .filter((F.col("fecha_pedido") >= F.lit(since)) & equals_clean("estado", status))
              .select("pedido_id", "cliente_id", "fecha_pedido"))
    customers = current_customers(clientes).select("cliente_id", clean_key("ciudad").alias("ciudad"))
    joined = orders.join(customers, "cliente_id")
    return joined.groupBy("ciudad", month_start("fecha_pedido").alias("mes")).agg(
        F.count_distinct("pedido_id").alias("pedidos"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cliente_id", lg_k)).cast("bigint").alias("clientes_aprox"),
    )


def order_status_summary(pedidos: DataFrame) -> DataFrame:
    """Orders and recorded amount per cleaned status and order month, with the orders lacking a total."""
    orders = distinct_rows(pedidos)
    return orders.groupBy(clean_key("estado").alias("estado"), month_start("fecha_pedido").alias("mes")).agg(
        F.count_distinct("pedido_id").alias("pedidos"), money_sum("total").alias("importe"),
        F.count_if(F.col("total").isNull()).alias("sin_total"))


ORDER_STATUS_SUMMARY_SQL = """
SELECT lower(trim(estado)) AS estado, CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes,
       count(DISTINCT pedido_id) AS pedidos, CAST(sum(total) AS DECIMAL(38,2)) AS importe,
       count(*) FILTER (WHERE total IS NULL) AS sin_total
FROM (SELECT DISTINCT * FROM pedidos) GROUP BY 1, 2
"""


# -- jobs over a folder of tables -------------------------------------------------------------------------

def run_top_products_city_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_city_month(*read_tables(spark, base_dir, "clientes", "pedidos", "detalle_pedidos", "productos"))


def run_orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_per_customer(*read_tables(spark, base_dir, "clientes", "pedidos"))


def run_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_customers(*read_tables(spark, base_dir, "clientes"))


def run_order_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_line_report(*read_tables(spark, base_dir, "clientes", "pedidos", "detalle_pedidos", "productos"))


def run_order_line_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_line_enriched(*read_tables(spark, base_dir, "clientes", "pedidos", "detalle_pedidos", "productos"))


def run_customers_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_per_city(*read_tables(spark, base_dir, "clientes"))


def run_big_order_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return big_order_customers(*read_tables(spark, base_dir, "clientes", "pedidos"))


def run_customer_spend_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_spend_ranking(*read_tables(spark, base_dir, "clientes", "pedidos"))


def run_order_totals_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    from cuadra.session import run_dir
    pedidos, detalle = read_tables(spark, base_dir, "pedidos", "detalle_pedidos")
    out = run_dir(spark, "order_totals_from_lines")
    totals = order_totals_from_lines(pedidos, detalle)
    totals.write.parquet(f"{out}/totals")
    totals = spark.read.parquet(f"{out}/totals")
    order_snapshot_with_line_totals(pedidos, totals).write.parquet(f"{out}/pedidos")
    return totals


def run_monthly_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_revenue_by_category(*read_tables(spark, base_dir, "pedidos", "detalle_pedidos", "productos"))


def run_customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_lifetime_summary(*read_tables(spark, base_dir, "clientes", "pedidos"))


def run_newest_orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest_orders_per_customer(*read_tables(spark, base_dir, "pedidos"))


def run_approx_unique_customers_city_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_unique_customers_city_month(*read_tables(spark, base_dir, "clientes", "pedidos"))



def run_order_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_status_summary(*read_tables(spark, base_dir, "pedidos"))
