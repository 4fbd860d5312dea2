"""Streaming daily sales: arrival in pieces, late rows, a crash and a restart."""

import os
import tempfile

import pyarrow.parquet as pq

from frames import compare
from shopgrid import session
from shopgrid.plans import sales, star
from shopgrid.streaming.daily_sales import DailySalesStream


def _split(src_file: str, out_dir: str, parts: int, reverse: bool) -> None:
    table = pq.read_table(src_file)
    n = table.num_rows
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    for i, p in enumerate(order):
        lo, hi = p * n // parts, (p + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_restart_counts_nothing_twice(spark, sf001, duck001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines_dir, orders_dir = os.path.join(work, "lines"), os.path.join(work, "orders")
    os.makedirs(lines_dir)
    os.makedirs(orders_dir)
    # lines arrive newest first, so many lines come before their order
    _split(os.path.join(sf001, "order_details.parquet"), lines_dir, 4, reverse=True)
    _split(os.path.join(sf001, "store_orders.parquet"), orders_dir, 4, reverse=False)
    x = star.Extracts.read(spark, sf001)
    ids = x.customers.select("customer_id").unionByName(x.customer_updates.select("customer_id"))

    def job():
        return DailySalesStream(spark, os.path.join(work, "job"), star.resolvable_products(x), ids, x.employees)

    job().run(lines_dir, orders_dir, max_files=1, stop_after_batches=2)
    final = job()
    final.run(lines_dir, orders_dir, max_files=1)
    assert not compare(final.result(), duck001, sales.DAILY_SALES_SQL)


def test_shuffles_grow_with_the_lines_kept(spark, sf001, monkeypatch):
    setting, work = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(session, "PARTITION_ROWS", 200)
    lines = pq.ParquetFile(os.path.join(sf001, "order_details.parquet")).metadata.num_rows
    x = star.Extracts.read(spark, sf001)
    ids = x.customers.select("customer_id")
    try:
        DailySalesStream(spark, work, star.resolvable_products(x), ids, x.employees).run(
            os.path.join(sf001, "order_details.parquet"), os.path.join(sf001, "store_orders.parquet"))
        assert spark.conf.get(setting) == str(-(-lines // 200))
    finally:
        spark.conf.unset(setting)
