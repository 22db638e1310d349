"""Declared schemas of the shop, sales-fact and ledger tables.

Money is decimal with two places, timestamps carry no zone, integer keys
are 64-bit.  Reading with these schemas never infers a type from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

D10 = T.DecimalType(10, 2)
D12 = T.DecimalType(12, 2)
D15 = T.DecimalType(15, 2)
D18 = T.DecimalType(18, 2)
D38 = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


CLIENTES = T.StructType([
    _f("cliente_id", T.LongType()), _f("nombre", T.StringType()), _f("email", T.StringType()),
    _f("ciudad", T.StringType()), _f("fecha_registro", T.DateType()), _f("activo", T.BooleanType()),
    _f("actualizado_en", TS),
])

PRODUCTOS = T.StructType([
    _f("producto_id", T.LongType()), _f("nombre_producto", T.StringType()),
    _f("categoria", T.StringType()), _f("precio", D10), _f("stock", T.IntegerType()),
    _f("activo", T.BooleanType()),
])

PEDIDOS = T.StructType([
    _f("pedido_id", T.LongType()), _f("cliente_id", T.LongType()), _f("fecha_pedido", T.DateType()),
    _f("total", D10), _f("estado", T.StringType()), _f("cargado_en", TS),
])

DETALLE_PEDIDOS = T.StructType([
    _f("detalle_id", T.LongType()), _f("pedido_id", T.LongType()), _f("producto_id", T.LongType()),
    _f("cantidad", T.IntegerType()), _f("precio_unitario", D10),
])

VENTAS = T.StructType([
    _f("id", T.LongType()), _f("fecha_venta", T.DateType()), _f("cliente_id", T.LongType()),
    _f("producto_id", T.LongType()), _f("cantidad", T.IntegerType()), _f("precio_unitario", D18),
    _f("total", D12), _f("sucursal_id", T.IntegerType()), _f("vendedor_id", T.IntegerType()),
    _f("created_at", TS),
])

CUENTAS = T.StructType([
    _f("id", T.LongType()), _f("numero_cuenta", T.StringType()), _f("titular", T.StringType()),
    _f("saldo", D15), _f("sucursal", T.StringType()), _f("fecha_creacion", TS),
    _f("ultima_modificacion", TS), _f("version", T.IntegerType()),
])

TRANSFERENCIAS = T.StructType([
    _f("txn_id", T.StringType()), _f("seq", T.LongType()), _f("cuenta_origen", T.StringType()),
    _f("cuenta_destino", T.StringType()), _f("monto", D15), _f("modo", T.StringType()),
    _f("solicitado_en", TS), _f("recibido_en", TS),
])

TRANSACCIONES_LOG = T.StructType([
    _f("id", T.LongType()), _f("transaccion_id", T.StringType()), _f("sucursal", T.StringType()),
    _f("cuenta_id", T.LongType()), _f("tipo_operacion", T.StringType()), _f("monto", D15),
    _f("estado", T.StringType()), _f("timestamp_inicio", TS), _f("timestamp_prepare", TS),
    _f("timestamp_final", TS), _f("descripcion", T.StringType()),
])

SAGA_DATOS = T.StructType([
    _f("cuenta_origen", T.StringType()), _f("cuenta_destino", T.StringType()),
    _f("monto", D15), _f("db_destino", T.StringType()),
])

SAGA_ORDENES = T.StructType([
    _f("orden_id", T.StringType()), _f("tipo", T.StringType()), _f("estado", T.StringType()),
    _f("datos", SAGA_DATOS), _f("paso_actual", T.IntegerType()), _f("timestamp_inicio", TS),
    _f("timestamp_final", TS),
])

SAGA_PASOS = T.StructType([
    _f("id", T.LongType()), _f("orden_id", T.StringType()), _f("numero_paso", T.IntegerType()),
    _f("nombre_paso", T.StringType()), _f("estado", T.StringType()),
    _f("accion_ejecutada", T.StringType()), _f("compensacion_ejecutada", T.StringType()),
    _f("timestamp_ejecucion", TS), _f("timestamp_compensacion", TS), _f("error_mensaje", T.StringType()),
])

SAGA_EVENTOS = T.StructType([
    _f("orden_id", T.StringType()), _f("numero_evento", T.IntegerType()),
    _f("tipo_evento", T.StringType()), _f("descripcion", T.StringType()), _f("timestamp_evento", TS),
])

TABLES = {
    "clientes": CLIENTES,
    "productos": PRODUCTOS,
    "pedidos": PEDIDOS,
    "detalle_pedidos": DETALLE_PEDIDOS,
    "ventas": VENTAS,
    "cuentas": CUENTAS,
    "cuentas_norte": CUENTAS,
    "cuentas_centro": CUENTAS,
    "cuentas_sur": CUENTAS,
    "transferencias": TRANSFERENCIAS,
    "transacciones_log": TRANSACCIONES_LOG,
    "saga_ordenes": SAGA_ORDENES,
    "saga_pasos": SAGA_PASOS,
}
