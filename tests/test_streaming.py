import os
from collections import Counter

import numpy as np
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cuadra.plans import sales
from cuadra.session import run_dir
from cuadra.sources.tables import read_table
from cuadra.streaming import sales as stream_sales
from cuadra.streaming import transfers as stream_transfers
from tests.helpers import assert_same_as_sql, rows_of, written_plans


def split_feed(src: str, folder: str, parts: int, order_col: str) -> list[str]:
    """Write the table as ``parts`` files in arrival order; returns their paths."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src).sort_by(order_col)
    paths = []
    for i, idx in enumerate(np.array_split(np.arange(table.num_rows), parts)):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if len(idx):
            pq.write_table(table.take(idx), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
            paths.append(path)
    return paths


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_restart_equals_batch_load(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = run_dir(spark, "test_stream_ingest")
    feed = f"{out}/feed"
    split_feed(os.path.join(sf001, "ventas.parquet"), f"{out}/all", 6, "created_at")
    os.makedirs(feed)
    files = sorted(os.listdir(f"{out}/all"))
    for f in files[:3]:
        os.link(f"{out}/all/{f}", f"{feed}/{f}")
    args = (f"{out}/t", f"{out}/q", f"{out}/cp")
    for q in stream_sales.ingest_partitioned(stream_sales.sales_stream(spark, feed, 1), *args):
        q.awaitTermination()
    for f in files[3:]:
        os.link(f"{out}/all/{f}", f"{feed}/{f}")
    for q in stream_sales.ingest_partitioned(stream_sales.sales_stream(spark, feed, 1), *args):
        q.awaitTermination()
    got = spark.read.parquet(f"{out}/t").select(*sales.VENTAS_COLUMNS)
    expected = sales.partition_sales_by_year(read_table(spark, sf001, "ventas")).filter(F.col("anio").isNotNull())
    assert rows_of(got) == rows_of(expected.select(*sales.VENTAS_COLUMNS))
    assert_same_as_sql(stream_sales.ingest_report(spark, f"{out}/t", f"{out}/q"), sf001,
                       stream_sales.STREAM_SALES_PARTITIONED_INGEST_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_branch_totals_match_batch(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = run_dir(spark, "test_stream_totals")
    split_feed(os.path.join(sf001, "ventas.parquet"), f"{out}/feed", 5, "created_at")
    q = stream_sales.keep_totals_table(
        stream_sales.branch_day_totals(stream_sales.sales_stream(spark, f"{out}/feed", 2)), f"{out}/tot", f"{out}/cp")
    q.awaitTermination()
    assert_same_as_sql(stream_sales.latest_totals(spark, f"{out}/tot"), sf001,
                       stream_sales.STREAM_BRANCH_DAILY_TOTALS_SQL)


def test_transfer_stream_settles_every_request_once(spark, sf001):
    out = run_dir(spark, "test_stream_transfers")
    split_feed(os.path.join(sf001, "transferencias.parquet"), f"{out}/feed", 4, "recibido_en")
    cuentas = read_table(spark, sf001, "cuentas")
    q = stream_transfers.settle_stream(stream_transfers.request_stream(spark, f"{out}/feed", 1), cuentas,
                                       f"{out}/root", f"{out}/cp")
    q.awaitTermination()
    dec = spark.read.parquet(f"{out}/root/decisions")
    distinct = read_table(spark, sf001, "transferencias").distinct()
    assert Counter(r.txn_id for r in dec.collect()) == Counter(r.txn_id for r in distinct.collect())
    last = spark.read.parquet(f"{out}/root/cuentas").agg(F.max("v")).first()[0]
    final = spark.read.parquet(f"{out}/root/cuentas").filter(F.col("v") == last)
    before = cuentas.agg(F.sum("saldo")).first()[0]
    assert final.agg(F.sum("saldo")).first()[0] == before
    ended_negative = {r.numero_cuenta for r in final.filter(F.col("saldo") < 0).collect()}
    started_negative = {r.numero_cuenta for r in cuentas.filter(F.col("saldo") < 0).collect()}
    assert ended_negative <= started_negative


def test_transfer_stream_restart_decides_each_request_once(spark, sf0001):
    out = run_dir(spark, "test_stream_transfers_restart")
    split_feed(os.path.join(sf0001, "transferencias.parquet"), f"{out}/all", 4, "recibido_en")
    os.makedirs(f"{out}/feed")
    files = sorted(os.listdir(f"{out}/all"))
    cuentas = read_table(spark, sf0001, "cuentas")
    for chunk in (files[:2], files[2:]):
        for f in chunk:
            os.link(f"{out}/all/{f}", f"{out}/feed/{f}")
        stream_transfers.settle_stream(stream_transfers.request_stream(spark, f"{out}/feed", 1), cuentas,
                                       f"{out}/root", f"{out}/cp").awaitTermination()
    dec = spark.read.parquet(f"{out}/root/decisions")
    distinct = read_table(spark, sf0001, "transferencias").distinct()
    assert Counter(r.txn_id for r in dec.collect()) == Counter(r.txn_id for r in distinct.collect())
    assert len({r.lote for r in dec.collect()}) >= 2


def test_an_old_file_that_arrives_last_loses_no_row(spark, sf0001):
    from cuadra.sources.tables import read_table
    out = run_dir(spark, "test_late_file")
    sales = read_table(spark, sf0001, "ventas")
    newest = sales.agg({"created_at": "max"}).first()[0]
    late = sales.filter(sales.created_at < newest.replace(year=newest.year - 2))
    for rows in (sales.exceptAll(late), late):
        rows.coalesce(1).write.mode("append").parquet(f"{out}/feed")
        for q in stream_sales.ingest_partitioned(stream_sales.sales_stream(spark, f"{out}/feed"), f"{out}/t", f"{out}/r", f"{out}/c"):
            q.awaitTermination()
    report = stream_sales.ingest_report(spark, f"{out}/t", f"{out}/r")
    assert sum(r.filas for r in report.collect()) == sales.distinct().count()


def test_settlement_sends_no_table_through_the_driver(spark, sf0001, monkeypatch):
    plans = written_plans(monkeypatch, lambda: stream_transfers.run_stream_transfer_settlement(spark, sf0001))
    assert len(plans) > 4 and not [p for p in plans if "BroadcastExchange" in p]
