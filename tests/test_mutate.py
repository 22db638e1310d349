import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cuadra.operators import mutate
from cuadra.sources.schemas import CUENTAS

T0 = dt.datetime(2025, 4, 1)


def accounts(spark):
    # made-up accounts for the test
    rows = [(1, "CTA-001", "Ana", Decimal("5000.00"), "Norte", T0, T0, 1),
            (2, "CTA-002", "Luis", Decimal("3000.00"), "Norte", T0, T0, 1),
            (3, "CTA-003", None, None, "Sur", T0, T0, 1)]
    return spark.createDataFrame(rows, CUENTAS)


def test_update_where_sees_old_row(spark):
    df = accounts(spark)
    out = mutate.update_where(df, F.col("saldo") > 4000, {"saldo": F.col("saldo") - 100, "titular": F.col("numero_cuenta")})
    got = {r.id: (r.saldo, r.titular) for r in out.collect()}
    assert got == {1: (Decimal("4900.00"), "CTA-001"), 2: (Decimal("3000.00"), "Luis"), 3: (None, None)}
    assert mutate.update_where(df, F.col("id") == 99, {"saldo": F.lit(0)}).count() == 3


def test_apply_deltas_and_versions(spark):
    df = accounts(spark)
    deltas = spark.createDataFrame([("Norte", 1, Decimal("-500.00")), ("Norte", 2, Decimal("500.00")),
                                    ("Norte", 2, Decimal("1.00")), ("Sur", 9, Decimal("7.00"))],
                                   "sucursal string, id bigint, delta decimal(15,2)")
    out = {r.id: r.saldo for r in mutate.apply_deltas(df, deltas, ["sucursal", "id"], "saldo").collect()}
    assert out == {1: Decimal("4500.00"), 2: Decimal("3501.00"), 3: None}
    v = {r.id: (r.saldo, r.version, r.ultima_modificacion)
         for r in mutate.versioned_update(df, deltas, ["sucursal", "id"], as_of=dt.datetime(2025, 5, 1)).collect()}
    assert v[1] == (Decimal("4500.00"), 2, dt.datetime(2025, 5, 1)) and v[2][1] == 3 and v[3] == (None, 1, T0)


def test_update_from_aggregate_null_without_children(spark):
    parent = spark.createDataFrame([(1, Decimal("0.00")), (2, Decimal("0.00"))], "pedido_id bigint, total decimal(12,2)")
    child = spark.createDataFrame([(1, 2, Decimal("10.00")), (1, 1, Decimal("5.50"))],
                                  "pedido_id bigint, cantidad int, precio decimal(10,2)")
    out = mutate.update_from_aggregate(parent, child, ["pedido_id"], "total", F.sum(F.col("cantidad") * F.col("precio")))
    assert {r.pedido_id: r.total for r in out.collect()} == {1: Decimal("25.50"), 2: None}


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([("x", None)], "nombre string, email string")
    out = mutate.apply_defaults(df, {"email": F.lit("d@e"), "activo": F.lit(True)}).first()
    assert out.email is None and out.activo is True


def test_atomic_groups(spark):
    ch = spark.createDataFrame([("t1", 10), ("t1", 20), ("t2", 5), ("t2", -1), ("t3", None), ("t4", 1)],
                               "txn string, monto int")
    rb = spark.createDataFrame([("t4",)], "txn string")
    out = mutate.atomic_groups(ch, "txn", F.col("monto") > 0, rb)
    assert sorted((r.txn, r.monto) for r in out.collect()) == [("t1", 10), ("t1", 20)]


def test_checks_pass_fail_and_null(spark):
    from cuadra.operators import checks
    df = spark.createDataFrame([(1, "abc", Decimal("5.00")), (2, "abcdef", Decimal("123456.00")), (3, None, None)],
                               "k bigint, s string, m decimal(12,2)")
    rules = [checks.max_length("s", 5), checks.fits_decimal("m", 5, 2), checks.check("m", F.col("m") >= 0),
             checks.not_null("s")]
    got = sorted((r.row_key, r.rule, r.column_name) for r in checks.violations(df, "t", F.col("k"), rules).collect())
    assert got == [(2, "domain", "m"), (2, "length", "s"), (3, "not_null", "s")]
    clean, bad = checks.split_clean(df, rules)
    assert [r.k for r in clean.collect()] == [1] and sorted(r.k for r in bad.collect()) == [2, 3]
