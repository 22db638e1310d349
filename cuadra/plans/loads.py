"""Load checks and upkeep: validation with quarantine, row counts, column profiles,
customer snapshots, id assignment and extracts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.text import equals_clean
from cuadra.operators import checks, commits
from cuadra.operators.layout import cluster_by_keys
from cuadra.operators.ranking import increasing_ids
from cuadra.plans.sites import SITE_TABLES
from cuadra.session import run_dir
from cuadra.sources.schemas import TABLES
from cuadra.sources.tables import current_customers, distinct_rows, latest_per_key, read_table, read_tables

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name"]


# -- retail load -----------------------------------------------------------------------------------------

def retail_rules():
    """Column rules of the shop tables (declared lengths and checks)."""
    return {
        "clientes": [checks.max_length("nombre", 100), checks.max_length("email", 100), checks.max_length("ciudad", 50)],
        "productos": [checks.check("stock", F.col("stock") >= 0), checks.max_length("nombre_producto", 100),
                      checks.max_length("categoria", 50)],
        "pedidos": [checks.max_length("estado", 20)],
        "detalle_pedidos": [],
    }


def retail_load_validate(clientes: DataFrame, productos: DataFrame, pedidos: DataFrame, detalle: DataFrame):
    """Key, foreign-key and domain violations of the shop tables, and their clean rows.

    Exact repeats are dropped and only the newest customer version is kept
    first.  Returns ``(violations, clean)`` where ``clean`` maps each table
    name to its rows without violations.
    """
    tables = {
        "clientes": current_customers(clientes),
        "productos": distinct_rows(productos),
        "pedidos": distinct_rows(pedidos),
        "detalle_pedidos": distinct_rows(detalle),
    }
    keys = {"clientes": "cliente_id", "productos": "producto_id", "pedidos": "pedido_id",
            "detalle_pedidos": "detalle_id"}
    rules = retail_rules()
    flagged = {}
    for name, df in tables.items():
        flagged[name] = checks.flag_duplicates(df, [keys[name]], "_dup")
        rules[name] = [checks.Rule("unique", keys[name], F.col("_dup"))] + rules[name]
    flagged["pedidos"] = checks.flag_missing_parent(flagged["pedidos"], ["cliente_id"], tables["clientes"],
                                                    ["cliente_id"], "_fk_c")
    rules["pedidos"].append(checks.Rule("foreign_key", "cliente_id", F.col("_fk_c")))
    d = checks.flag_missing_parent(flagged["detalle_pedidos"], ["pedido_id"], tables["pedidos"], ["pedido_id"], "_fk_o")
    d = checks.flag_missing_parent(d, ["producto_id"], tables["productos"], ["producto_id"], "_fk_p")
    flagged["detalle_pedidos"] = d
    rules["detalle_pedidos"] += [checks.Rule("foreign_key", "pedido_id", F.col("_fk_o")),
                                 checks.Rule("foreign_key", "producto_id", F.col("_fk_p"))]
    found = None
    clean = {}
    for name, df in flagged.items():
        v = checks.violations(df, name, F.col(keys[name]).cast("bigint"), rules[name])
        found = v if found is None else found.unionByName(v)
        ok, _ = checks.split_clean(df, rules[name])
        clean[name] = ok.select(*tables[name].columns)
    return found, clean, flagged, rules


RETAIL_LOAD_VALIDATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id
           ORDER BY actualizado_en DESC) = 1),
p AS (SELECT DISTINCT * FROM productos), o AS (SELECT DISTINCT * FROM pedidos), l AS (SELECT DISTINCT * FROM detalle_pedidos)
SELECT 'clientes' AS table_name, cliente_id AS row_key, 'unique' AS rule, 'cliente_id' AS column_name FROM c
  WHERE cliente_id IN (SELECT cliente_id FROM c GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'productos', producto_id, 'unique', 'producto_id' FROM p
  WHERE producto_id IN (SELECT producto_id FROM p GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'pedidos', pedido_id, 'unique', 'pedido_id' FROM o
  WHERE pedido_id IN (SELECT pedido_id FROM o GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'detalle_pedidos', detalle_id, 'unique', 'detalle_id' FROM l
  WHERE detalle_id IN (SELECT detalle_id FROM l GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'pedidos', pedido_id, 'foreign_key', 'cliente_id' FROM o
  WHERE cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT cliente_id FROM c)
UNION ALL SELECT 'detalle_pedidos', detalle_id, 'foreign_key', 'pedido_id' FROM l
  WHERE pedido_id IS NOT NULL AND pedido_id NOT IN (SELECT pedido_id FROM o)
UNION ALL SELECT 'detalle_pedidos', detalle_id, 'foreign_key', 'producto_id' FROM l
  WHERE producto_id IS NOT NULL AND producto_id NOT IN (SELECT producto_id FROM p WHERE producto_id IS NOT NULL)
UNION ALL SELECT 'productos', producto_id, 'check', 'stock' FROM p WHERE stock < 0
UNION ALL SELECT 'clientes', cliente_id, 'length', 'nombre' FROM c WHERE length(nombre) > 100
UNION ALL SELECT 'clientes', cliente_id, 'length', 'email' FROM c WHERE length(email) > 100
UNION ALL SELECT 'clientes', cliente_id, 'length', 'ciudad' FROM c WHERE length(ciudad) > 50
UNION ALL SELECT 'productos', producto_id, 'length', 'nombre_producto' FROM p WHERE length(nombre_producto) > 100
UNION ALL SELECT 'productos', producto_id, 'length', 'categoria' FROM p WHERE length(categoria) > 50
UNION ALL SELECT 'pedidos', pedido_id, 'length', 'estado' FROM o WHERE length(estado) > 20
"""


def run_retail_load_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "retail_load_validate")
    found, clean, flagged, rules = retail_load_validate(
        *read_tables(spark, base_dir, "clientes", "productos", "pedidos", "detalle_pedidos"))
    found.write.parquet(f"{out}/violations")
    for name, df in clean.items():
        df.write.parquet(f"{out}/clean/{name}")
        _, bad = checks.split_clean(flagged[name], rules[name])
        bad.select(*TABLES[name].fieldNames(), "reglas").write.parquet(f"{out}/quarantine/{name}")
    return spark.read.parquet(f"{out}/violations")


# -- ledger load -----------------------------------------------------------------------------------------

def ledger_load_validate(cuentas: DataFrame, transacciones_log: DataFrame):
    """Not-null, key, balance, length and foreign-key violations of accounts and journal."""
    acc = checks.flag_duplicates(cuentas, ["numero_cuenta"], "_dup_n")
    acc = checks.flag_duplicates(acc, ["sucursal", "id"], "_dup_k")
    acc_rules = [
        checks.not_null("titular"), checks.not_null("saldo"),
        checks.Rule("unique", "numero_cuenta", F.col("_dup_n")), checks.Rule("unique", "id", F.col("_dup_k")),
        checks.check("saldo", F.col("saldo") >= 0),
        checks.max_length("numero_cuenta", 20), checks.max_length("titular", 100),
    ]
    legs = distinct_rows(transacciones_log)
    j = checks.flag_duplicates(legs, ["id"], "_dup")
    j = checks.flag_missing_parent(j, ["sucursal", "cuenta_id"], cuentas, ["sucursal", "id"], "_fk")
    leg_rules = [
        checks.not_null("transaccion_id"), checks.Rule("unique", "id", F.col("_dup")),
        checks.max_length("transaccion_id", 50), checks.max_length("tipo_operacion", 20),
        checks.max_length("estado", 20), checks.Rule("foreign_key", "cuenta_id", F.col("_fk")),
    ]
    found = checks.violations(acc, "cuentas", F.col("numero_cuenta"), acc_rules).unionByName(
        checks.violations(j, "transacciones_log", F.col("id").cast("string"), leg_rules))
    return found, (acc, acc_rules), (j, leg_rules)


LEDGER_LOAD_VALIDATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM transacciones_log)
SELECT 'cuentas' AS table_name, numero_cuenta AS row_key, 'not_null' AS rule, 'titular' AS column_name FROM cuentas
  WHERE titular IS NULL
UNION ALL SELECT 'cuentas', numero_cuenta, 'not_null', 'saldo' FROM cuentas WHERE saldo IS NULL
UNION ALL SELECT 'cuentas', numero_cuenta, 'unique', 'numero_cuenta' FROM cuentas
  WHERE numero_cuenta IN (SELECT numero_cuenta FROM cuentas GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'cuentas', numero_cuenta, 'unique', 'id' FROM cuentas
  WHERE (sucursal, id) IN (SELECT (sucursal, id) FROM cuentas GROUP BY sucursal, id HAVING count(*) > 1)
UNION ALL SELECT 'cuentas', numero_cuenta, 'check', 'saldo' FROM cuentas WHERE saldo < 0
UNION ALL SELECT 'cuentas', numero_cuenta, 'length', 'numero_cuenta' FROM cuentas WHERE length(numero_cuenta) > 20
UNION ALL SELECT 'cuentas', numero_cuenta, 'length', 'titular' FROM cuentas WHERE length(titular) > 100
UNION ALL SELECT 'transacciones_log', CAST(id AS VARCHAR), 'not_null', 'transaccion_id' FROM l WHERE transaccion_id IS NULL
UNION ALL SELECT 'transacciones_log', CAST(id AS VARCHAR), 'unique', 'id' FROM l
  WHERE id IN (SELECT id FROM l GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'transacciones_log', CAST(id AS VARCHAR), 'length', 'transaccion_id' FROM l WHERE length(transaccion_id) > 50
UNION ALL SELECT 'transacciones_log', CAST(id AS VARCHAR), 'length', 'tipo_operacion' FROM l WHERE length(tipo_operacion) > 20
UNION ALL SELECT 'transacciones_log', CAST(id AS VARCHAR), 'length', 'estado' FROM l WHERE length(estado) > 20
UNION ALL SELECT 'transacciones_log', CAST(id AS VARCHAR), 'foreign_key', 'cuenta_id' FROM l
  WHERE sucursal IS NOT NULL AND cuenta_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cuentas c WHERE c.sucursal = l.sucursal AND c.id = l.cuenta_id)
"""


def run_ledger_load_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "ledger_load_validate")
    cuentas, log = read_tables(spark, base_dir, "cuentas", "transacciones_log")
    found, (acc, acc_rules), (legs, leg_rules) = ledger_load_validate(cuentas, log)
    found.write.parquet(f"{out}/violations")
    for name, df, rules in (("cuentas", acc, acc_rules), ("transacciones_log", legs, leg_rules)):
        ok, bad = checks.split_clean(df, rules)
        ok.select(*TABLES[name].fieldNames()).write.parquet(f"{out}/clean/{name}")
        bad.select(*TABLES[name].fieldNames(), "reglas").write.parquet(f"{out}/quarantine/{name}")
    return spark.read.parquet(f"{out}/violations")


# -- counts and profiles ---------------------------------------------------------------------------------

def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct non-null first-column values per table, labelled."""
    out = None
    for name, df in tables.items():
        first = df.columns[0]
        rows = df.agg(F.count(F.lit(1)).alias("filas"), F.count_distinct(first).alias("claves"))
        dist = distinct_rows(df).agg(F.count(F.lit(1)).alias("filas_distintas"))
        r = rows.withColumn("_j", F.lit(1)).join(dist.withColumn("_j", F.lit(1)), "_j").select(
            F.lit(name).alias("table_name"), "filas", "filas_distintas", "claves")
        out = r if out is None else out.unionByName(r)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS filas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS filas_distintas, "
    f"(SELECT count(DISTINCT {c}) FROM {t}) AS claves"
    for t, c in [("clientes", "cliente_id"), ("productos", "producto_id"), ("pedidos", "pedido_id"),
                 ("detalle_pedidos", "detalle_id"), ("ventas", "id"), ("cuentas", "id"), ("transferencias", "txn_id"),
                 ("transacciones_log", "id"), ("saga_ordenes", "orden_id"), ("saga_pasos", "id")])


def run_table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_row_counts({n: read_table(spark, base_dir, n) for n in TABLES if n not in SITE_TABLES.values()})


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct non-null values, minimum and maximum (as text) of every column.

    Distinct values are counted for each column by itself.  Counted together,
    every row would be held once for each column, with all columns.
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.min(c).cast("string").alias(f"lo_{c}"),
                     F.max(c).cast("string").alias(f"hi_{c}")]
        wide = df.agg(*aggs)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulos"),
                                   F.col(f"lo_{c}").alias("minimo"), F.col(f"hi_{c}").alias("maximo")) for c in df.columns])
        distinct = reduce(DataFrame.unionByName, [
            df.agg(F.count_distinct(c).alias("distintos")).select(F.lit(c).alias("column_name"), "distintos") for c in df.columns])
        long = wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("filas"), F.inline(cells)).join(
            distinct.hint("merge"), "column_name")
        out = long if out is None else out.unionByName(long)
    return out.select("table_name", "column_name", "filas", "nulos", "distintos", "minimo", "maximo")


PROFILED = ("clientes", "productos", "pedidos", "detalle_pedidos", "ventas")


def run_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "column_profile")
    column_profile({n: read_table(spark, base_dir, n) for n in PROFILED}).write.parquet(f"{out}/column_profile")
    return spark.read.parquet(f"{out}/column_profile")


# -- customer snapshots ----------------------------------------------------------------------------------

def customer_change_counts(clientes: DataFrame, cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Customers inserted, updated, deleted and unchanged between the snapshot at ``cutoff`` and now."""
    a = latest_per_key(clientes.filter(F.col("actualizado_en") <= F.lit(cutoff)), "cliente_id", "actualizado_en")
    b = latest_per_key(clientes, "cliente_id", "actualizado_en")
    fields = ["nombre", "email", "ciudad", "fecha_registro", "activo"]
    a = a.select("cliente_id", *[F.col(c).alias(f"a_{c}") for c in fields], F.lit(True).alias("_a"))
    b = b.select("cliente_id", *[F.col(c).alias(f"b_{c}") for c in fields], F.lit(True).alias("_b"))
    j = a.join(b, "cliente_id", "full_outer")
    same = F.lit(True)
    for c in fields:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return j.agg(
        F.count_if(F.col("_a").isNull()).alias("insertados"), F.count_if(both & ~same).alias("actualizados"),
        F.count_if(F.col("_b").isNull()).alias("borrados"), F.count_if(both & same).alias("sin_cambio"))


CUSTOMER_CHANGE_COUNTS_SQL = """
WITH a AS (SELECT * FROM clientes WHERE actualizado_en <= TIMESTAMP '2025-01-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1),
b AS (SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1)
SELECT count(*) FILTER (WHERE a.cliente_id IS NULL) AS insertados,
       count(*) FILTER (WHERE a.cliente_id IS NOT NULL AND b.cliente_id IS NOT NULL AND (
         a.nombre IS DISTINCT FROM b.nombre OR a.email IS DISTINCT FROM b.email OR a.ciudad IS DISTINCT FROM b.ciudad
         OR a.fecha_registro IS DISTINCT FROM b.fecha_registro OR a.activo IS DISTINCT FROM b.activo)) AS actualizados,
       count(*) FILTER (WHERE b.cliente_id IS NULL) AS borrados,
       count(*) FILTER (WHERE a.cliente_id IS NOT NULL AND b.cliente_id IS NOT NULL AND NOT (
         a.nombre IS DISTINCT FROM b.nombre OR a.email IS DISTINCT FROM b.email OR a.ciudad IS DISTINCT FROM b.ciudad
         OR a.fecha_registro IS DISTINCT FROM b.fecha_registro OR a.activo IS DISTINCT FROM b.activo)) AS sin_cambio
FROM a FULL OUTER JOIN b ON a.cliente_id = b.cliente_id
"""


def run_customer_change_counts(spark, base_dir):
    return customer_change_counts(read_table(spark, base_dir, "clientes"))


def append_customer_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """New ids for a batch of customers without ids, above the target's largest id.

    Ids increase with ``(actualizado_en, origen_id)`` and may leave gaps; an
    omitted ``activo`` takes its default, true; explicit values are kept.
    """
    top = target.agg(F.max("cliente_id")).first()[0] or 0
    if "activo" not in batch.columns:
        batch = batch.withColumn("activo", F.lit(True))
    ordered = increasing_ids(batch, [F.col("actualizado_en").asc_nulls_first(), F.col("origen_id")], top + 1, "cliente_id")
    return ordered.select("origen_id", F.col("cliente_id").cast("bigint"), "nombre", "email", "ciudad",
                          "fecha_registro", F.col("activo").cast("boolean"))


def run_append_customer_batch(spark: SparkSession, base_dir: str, split: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Split the current customers at ``split``: older ones are the table, newer ones arrive as a batch."""
    out = run_dir(spark, "append_customer_batch")
    cur = current_customers(read_table(spark, base_dir, "clientes"))
    target = cur.filter(F.col("fecha_registro") < F.lit(split))
    batch = cur.filter(F.col("fecha_registro") >= F.lit(split)).select(
        F.col("cliente_id").alias("origen_id"), "nombre", "email", "ciudad", "fecha_registro", "actualizado_en")
    new_rows = append_customer_batch(target, batch)
    new_rows.write.parquet(f"{out}/new_rows")
    new_rows = spark.read.parquet(f"{out}/new_rows")
    target.select("cliente_id", "nombre", "email", "ciudad", "fecha_registro", "activo").write.parquet(f"{out}/clientes")
    new_rows.drop("origen_id").write.mode("append").parquet(f"{out}/clientes")
    return new_rows


def append_order_batch(batch: DataFrame, lines: DataFrame, target: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """Which orders of a batch can enter the order table ``target``, each whole or not at all.

    ``motivo`` is the first reason against an order: it is already there, its
    customer is unknown, or one of its lines lacks a quantity or a price or
    names an unknown product.  An order without lines can load.
    """
    # all of these grow with the shop, so none is sent to every task through the driver
    there = target.select("pedido_id").distinct().withColumn("_ya", F.lit(True)).hint("merge")
    customers = clientes.select("cliente_id").distinct().withColumn("_cliente", F.lit(True)).hint("merge")
    products = productos.select("producto_id").distinct().withColumn("_producto", F.lit(True)).hint("merge")
    bad = (F.col("cantidad").isNull() | F.col("precio_unitario").isNull()
           | (F.col("producto_id").isNotNull() & F.col("_producto").isNull()))
    per_order = lines.join(products, "producto_id", "left").groupBy("pedido_id").agg(
        F.count(F.lit(1)).alias("lineas"), F.bool_or(bad).alias("_mala")).hint("merge")
    reason = (F.when(F.col("_ya").isNotNull(), F.lit("ya_cargado"))
              .when(F.col("cliente_id").isNotNull() & F.col("_cliente").isNull(), F.lit("cliente_inexistente"))
              .when(F.col("_mala"), F.lit("linea_invalida")))
    return (batch.select("pedido_id", "cliente_id").join(there, "pedido_id", "left").join(customers, "cliente_id", "left")
            .join(per_order, "pedido_id", "left")
            .select("pedido_id", F.coalesce("lineas", F.lit(0)).cast("bigint").alias("lineas"), reason.isNull().alias("cargado"),
                    reason.alias("motivo")))


OUTCOME = T.StructType([T.StructField("pedido_id", T.LongType()), T.StructField("lineas", T.LongType()),
                        T.StructField("cargado", T.BooleanType()), T.StructField("motivo", T.StringType())])

APPEND_ORDER_BATCH_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos),
l AS (
  SELECT pedido_id, count(*) AS lineas,
         bool_or(cantidad IS NULL OR precio_unitario IS NULL OR (producto_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM productos p WHERE p.producto_id = d.producto_id))) AS mala
  FROM (SELECT DISTINCT * FROM detalle_pedidos) d GROUP BY 1
), r AS (
  SELECT o.pedido_id, coalesce(l.lineas, 0) AS lineas,
         CASE WHEN o.pedido_id IN (SELECT pedido_id FROM o WHERE cargado_en < TIMESTAMP '2025-03-01') THEN 'ya_cargado'
              WHEN o.cliente_id IS NOT NULL AND o.cliente_id NOT IN (SELECT cliente_id FROM clientes) THEN 'cliente_inexistente'
              WHEN l.mala THEN 'linea_invalida' END AS motivo
  FROM o LEFT JOIN l ON l.pedido_id = o.pedido_id WHERE o.cargado_en >= TIMESTAMP '2025-02-15'
)
SELECT pedido_id, lineas, motivo IS NULL AS cargado, motivo FROM r
"""


def load_order_batch(batch: DataFrame, lines: DataFrame, clientes: DataFrame, productos: DataFrame, store: str, run: str) -> DataFrame:
    """Add the loadable orders of a batch and their lines to the tables ``pedidos`` and ``detalle_pedidos`` of a store.

    Rejected orders and their lines go to ``pedidos_rechazados`` and
    ``detalle_rechazado`` with the reason.  Readers of the store see all four
    tables of the batch or none, and a batch repeated under its ``run`` enters
    once, wherever it was stopped.  Returns the outcome of each order.
    """
    spark = batch.sparkSession
    if not commits.finished(spark, store, run):
        folder = run_dir(spark, "order_batch")
        append_order_batch(batch, lines, commits.read_table(spark, store, "pedidos", batch.schema), clientes, productos).write.parquet(folder)
        outcome = spark.read.schema(OUTCOME).parquet(folder)
        loaded = outcome.filter("cargado").select("pedido_id").hint("merge")
        rejected = outcome.filter("not cargado").select("pedido_id", "motivo").hint("merge")
        commits.write_tables(spark, store, run, {
            "detalle_pedidos": lines.join(loaded, "pedido_id", "left_semi"), "pedidos": batch.join(loaded, "pedido_id", "left_semi"),
            "detalle_rechazado": lines.join(rejected, "pedido_id"), "pedidos_rechazados": batch.join(rejected, "pedido_id"), "lotes": outcome})
    return commits.read_table(spark, store, "lotes", OUTCOME, run)


def split_orders(pedidos: DataFrame, detalle: DataFrame, split: dt.datetime = dt.datetime(2025, 3, 1),
                 since: dt.datetime = dt.datetime(2025, 2, 15)) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Orders and lines loaded before ``split``, the table, and those from ``since`` on, the batch; what lies between comes again."""
    orders, lines, loaded_at = distinct_rows(pedidos), distinct_rows(detalle), F.col("cargado_en")
    moment = lambda t: F.lit(t).cast("timestamp_ntz")
    target, batch = orders.filter(loaded_at < moment(split)), orders.filter(loaded_at >= moment(since))
    of = lambda some: lines.join(some.hint("merge"), "pedido_id", "left_semi")
    return target, of(target), batch, of(batch)


def run_append_order_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest orders enter the table of earlier ones as a batch."""
    store = run_dir(spark, "append_order_batch")
    clientes, productos, pedidos, detalle = read_tables(spark, base_dir, "clientes", "productos", "pedidos", "detalle_pedidos")
    target, target_lines, batch, lines = split_orders(pedidos, detalle)
    commits.write_tables(spark, store, "inicio", {"pedidos": target, "detalle_pedidos": target_lines})
    return load_order_batch(batch, lines, clientes, productos, store, "lote")


def active_customer_extract(clientes: DataFrame, city: str = "Chiclayo") -> DataFrame:
    """The hot subset: active current customers of ``city``."""
    return (current_customers(clientes)
            .filter(equals_clean("ciudad", city) & F.coalesce(F.col("activo"), F.lit(False)))
            .select("cliente_id", "nombre", "email", "fecha_registro"))


ACTIVE_CUSTOMER_EXTRACT_SQL = """
WITH cur AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado_en DESC) = 1
)
SELECT cliente_id, nombre, email, fecha_registro FROM cur WHERE lower(trim(ciudad)) = 'chiclayo' AND activo
"""


def run_active_customer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "active_customer_extract")
    cluster_by_keys(active_customer_extract(read_table(spark, base_dir, "clientes")), ["cliente_id"]) \
        .write.parquet(f"{out}/extract")
    return spark.read.parquet(f"{out}/extract")

