"""Generated tables: the shop's formula tables and a random sales fact for layout benchmarks.

Each generator appends after the greatest id of the table it is given and
never repeats existing rows.  Random values come from a hash of
``(seed, column, row)``, so the same seed gives the same rows on any number
of executors or partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.operators.ranking import global_rank

# Cities of the customer generator, by g mod 5.
CITIES = ["Lima", "Arequipa", "Trujillo", "Cusco", "Piura"]
# Product categories, by g mod 4.
CATEGORIES = ["Electrónicos", "Ropa", "Hogar", "Deportes"]
# Order statuses, by g mod 4.
ORDER_STATUSES = ["Completado", "Pendiente", "Enviado", "Cancelado"]


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).first()[0] or 0


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _series(spark, n: int, partitions: int | None = None) -> DataFrame:
    """``generate_series(1, n)`` as column ``g``."""
    return spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("g"))


def gen_customers(clientes: DataFrame, n: int = 10_000, m: int = 5_000,
                  as_of: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Customers by formula after the current greatest id, then a single-city batch of ``m`` (``lote`` 2)."""
    spark = clientes.sparkSession
    b = _max_id(clientes, "cliente_id")
    g = F.col("g")
    first = _series(spark, n).select(
        (F.lit(b) + g).alias("cliente_id"), F.concat(F.lit("Cliente_"), g.cast("string")).alias("nombre"),
        F.concat(F.lit("cliente"), g.cast("string"), F.lit("@email.com")).alias("email"),
        _pick(CITIES, g % 5).alias("ciudad"), F.date_sub(F.lit(as_of), (g % 365).cast("int")).alias("fecha_registro"),
        (g % 10 != 0).alias("activo"), F.lit(1).alias("lote"))
    second = _series(spark, m).select(
        (F.lit(b + n) + g).alias("cliente_id"), F.concat(F.lit("NuevoCliente_"), g.cast("string")).alias("nombre"),
        F.concat(F.lit("nuevo"), g.cast("string"), F.lit("@email.com")).alias("email"), F.lit("Lima").alias("ciudad"),
        F.lit(as_of).alias("fecha_registro"), F.lit(True).alias("activo"), F.lit(2).alias("lote"))
    return first.unionByName(second)


def gen_products(productos: DataFrame, n: int = 1_000) -> DataFrame:
    """Products by formula: cyclic category, price ``g mod 500 + 10.99`` and stock ``g mod 100 + 1``."""
    b = _max_id(productos, "producto_id")
    g = F.col("g")
    return _series(productos.sparkSession, n).select(
        (F.lit(b) + g).alias("producto_id"), F.concat(F.lit("Producto_"), g.cast("string")).alias("nombre_producto"),
        _pick(CATEGORIES, g % 4).alias("categoria"),
        ((g % 500).cast(T.DecimalType(10, 2)) + F.lit(10.99).cast(T.DecimalType(10, 2))).cast(T.DecimalType(10, 2))
        .alias("precio"),
        ((g % 100) + 1).cast("int").alias("stock"))


def _indexed(keys: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct non-null keys with their 1-based position in ascending order, and their number."""
    distinct = keys.select(col).filter(F.col(col).isNotNull()).distinct()
    ranked = global_rank(distinct, col, "_pos", descending=False)
    return ranked.select(F.col("_pos").cast("long").alias("_pos"), col), distinct.count()


def gen_orders(clientes: DataFrame, pedidos: DataFrame, n: int = 50_000,
               as_of: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Orders by formula over a 180-day window, customers taken cyclically in id order."""
    b = _max_id(pedidos, "pedido_id")
    idx, k = _indexed(clientes, "cliente_id")
    g = F.col("g")
    rows = _series(pedidos.sparkSession, n).select(
        "g", (F.lit(b) + g).alias("pedido_id"),
        ((g % k) + 1).alias("_pos") if k else F.lit(None).cast("long").alias("_pos"),
        F.date_sub(F.lit(as_of), (g % 180).cast("int")).alias("fecha_pedido"),
        (((g % 500) + 50).cast(T.DecimalType(10, 0)) * F.lit(1.19).cast(T.DecimalType(3, 2)))
        .cast(T.DecimalType(10, 2)).alias("total"),
        _pick(ORDER_STATUSES, g % 4).alias("estado"))
    return rows.join(idx, "_pos", "left").select("pedido_id", "cliente_id", "fecha_pedido", "total", "estado")


def gen_order_lines(detalle: DataFrame, pedidos: DataFrame, productos: DataFrame, n: int = 150_000) -> DataFrame:
    """Order lines by formula: orders and products taken cyclically in id order."""
    b = _max_id(detalle, "detalle_id")
    orders, ko = _indexed(pedidos, "pedido_id")
    products, kp = _indexed(productos, "producto_id")
    g = F.col("g")
    rows = _series(detalle.sparkSession, n).select(
        (F.lit(b) + g).alias("detalle_id"),
        (((g % ko) + 1) if ko else F.lit(None).cast("long")).alias("_po"),
        (((g % kp) + 1) if kp else F.lit(None).cast("long")).alias("_pp"),
        ((g % 5) + 1).cast("int").alias("cantidad"),
        ((g % 200).cast(T.DecimalType(10, 2)) + F.lit(10.99).cast(T.DecimalType(10, 2))).cast(T.DecimalType(10, 2))
        .alias("precio_unitario"))
    rows = rows.join(orders.withColumnRenamed("_pos", "_po"), "_po", "left")
    rows = rows.join(products.withColumnRenamed("_pos", "_pp"), "_pp", "left")
    return rows.select("detalle_id", "pedido_id", "producto_id", "cantidad", "precio_unitario")


def _uniform_int(seed: int, tag: str, g: Column, lo: int, hi: int) -> Column:
    """A value in ``[lo, hi]`` from the hash of ``(seed, tag, g)``."""
    return (F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), g), F.lit(hi - lo + 1))).cast("long")


def gen_sales(ventas: DataFrame, n: int = 2_000_000, seed: int = 42,
              as_of: dt.datetime = dt.datetime(2025, 3, 31), partitions: int | None = None) -> DataFrame:
    """``n`` random sales after the greatest id, dated 2020-01-01 to 2024-12-31.

    Every value is drawn independently per row; ``total`` is the price times
    an independent factor between 1 and 11, so it need not equal price x
    quantity.
    """
    b = _max_id(ventas, "id")
    g = F.col("g")
    start = dt.date(2020, 1, 1)
    days = (dt.date(2024, 12, 31) - start).days
    price = (_uniform_int(seed, "precio", g, 1000, 101000).cast(T.DecimalType(20, 0)) / F.lit(100)).cast(
        T.DecimalType(18, 2))
    factor = (_uniform_int(seed, "factor", g, 1_000_000, 11_000_000).cast(T.DecimalType(20, 0)) / F.lit(1_000_000)) \
        .cast(T.DecimalType(9, 6))
    return _series(ventas.sparkSession, n, partitions).select(
        (F.lit(b) + g).alias("id"),
        F.date_add(F.lit(start), _uniform_int(seed, "fecha", g, 0, days).cast("int")).alias("fecha_venta"),
        _uniform_int(seed, "cliente", g, 1, 10_001).cast("int").alias("cliente_id"),
        _uniform_int(seed, "producto", g, 1, 5_001).cast("int").alias("producto_id"),
        _uniform_int(seed, "cantidad", g, 1, 11).cast("int").alias("cantidad"),
        price.alias("precio_unitario"),
        F.round(price * factor, 2).cast(T.DecimalType(12, 2)).alias("total"),
        _uniform_int(seed, "sucursal", g, 1, 51).cast("int").alias("sucursal_id"),
        _uniform_int(seed, "vendedor", g, 1, 201).cast("int").alias("vendedor_id"),
        F.lit(as_of).cast(T.TimestampNTZType()).alias("created_at"))


# -- jobs over a folder of tables -------------------------------------------------------------------------

def run_gen_customers(spark, base_dir):
    from cuadra.sources.tables import read_table
    return gen_customers(read_table(spark, base_dir, "clientes"))


def run_gen_products(spark, base_dir):
    from cuadra.sources.tables import read_table
    return gen_products(read_table(spark, base_dir, "productos"))


def run_gen_orders(spark, base_dir):
    from cuadra.sources.tables import read_table
    return gen_orders(read_table(spark, base_dir, "clientes"), read_table(spark, base_dir, "pedidos"))


def run_gen_order_lines(spark, base_dir):
    from cuadra.sources.tables import read_table
    return gen_order_lines(read_table(spark, base_dir, "detalle_pedidos"), read_table(spark, base_dir, "pedidos"),
                           read_table(spark, base_dir, "productos"))


def run_gen_sales(spark, base_dir):
    from cuadra.sources.tables import read_table
    return gen_sales(read_table(spark, base_dir, "ventas"))


GEN_CUSTOMERS_SQL = """
WITH b AS (SELECT coalesce(max(cliente_id), 0) AS b FROM clientes)
SELECT b.b + g AS cliente_id, 'Cliente_' || g AS nombre, 'cliente' || g || '@email.com' AS email,
       (['Lima', 'Arequipa', 'Trujillo', 'Cusco', 'Piura'])[g % 5 + 1] AS ciudad,
       CAST(DATE '2025-03-31' - CAST(g % 365 AS INTEGER) AS DATE) AS fecha_registro, g % 10 <> 0 AS activo, 1 AS lote
FROM range(1, 10001) t(g), b
UNION ALL
SELECT b.b + 10000 + g, 'NuevoCliente_' || g, 'nuevo' || g || '@email.com', 'Lima', DATE '2025-03-31', true, 2
FROM range(1, 5001) t(g), b
"""

GEN_PRODUCTS_SQL = """
WITH b AS (SELECT coalesce(max(producto_id), 0) AS b FROM productos)
SELECT b.b + g AS producto_id, 'Producto_' || g AS nombre_producto,
       (['Electrónicos', 'Ropa', 'Hogar', 'Deportes'])[g % 4 + 1] AS categoria,
       CAST((g % 500) + 10.99 AS DECIMAL(10,2)) AS precio, CAST((g % 100) + 1 AS INTEGER) AS stock
FROM range(1, 1001) t(g), b
"""

GEN_ORDERS_SQL = """
WITH b AS (SELECT coalesce(max(pedido_id), 0) AS b FROM pedidos),
c AS (SELECT cliente_id, row_number() OVER (ORDER BY cliente_id) AS pos
      FROM (SELECT DISTINCT cliente_id FROM clientes WHERE cliente_id IS NOT NULL)),
k AS (SELECT count(*) AS k FROM c)
SELECT b.b + g AS pedido_id, c.cliente_id, CAST(DATE '2025-03-31' - CAST(g % 180 AS INTEGER) AS DATE) AS fecha_pedido,
       CAST(((g % 500) + 50) * 1.19 AS DECIMAL(10,2)) AS total,
       (['Completado', 'Pendiente', 'Enviado', 'Cancelado'])[g % 4 + 1] AS estado
FROM range(1, 50001) t(g) CROSS JOIN b CROSS JOIN k LEFT JOIN c ON c.pos = (g % k.k) + 1
"""

GEN_ORDER_LINES_SQL = """
WITH b AS (SELECT coalesce(max(detalle_id), 0) AS b FROM detalle_pedidos),
o AS (SELECT pedido_id, row_number() OVER (ORDER BY pedido_id) AS pos
      FROM (SELECT DISTINCT pedido_id FROM pedidos WHERE pedido_id IS NOT NULL)),
p AS (SELECT producto_id, row_number() OVER (ORDER BY producto_id) AS pos
      FROM (SELECT DISTINCT producto_id FROM productos WHERE producto_id IS NOT NULL)),
k AS (SELECT (SELECT count(*) FROM o) AS ko, (SELECT count(*) FROM p) AS kp)
SELECT b.b + g AS detalle_id, o.pedido_id, p.producto_id, CAST((g % 5) + 1 AS INTEGER) AS cantidad,
       CAST((g % 200) + 10.99 AS DECIMAL(10,2)) AS precio_unitario
FROM range(1, 150001) t(g) CROSS JOIN b CROSS JOIN k
LEFT JOIN o ON o.pos = (g % k.ko) + 1 LEFT JOIN p ON p.pos = (g % k.kp) + 1
"""
