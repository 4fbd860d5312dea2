"""Staging and warehouse loads: fixed schemas, all-or-nothing publish, re-runs."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopgrid.plans import products, star, warehouse
from shopgrid.sources.schemas import STAGING_TABLES


def _copy_source(src: str) -> str:
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(src, name), os.path.join(dst, name))
    return dst


def test_staging_counts_every_row(spark, sf001):
    wdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.table_name: r.row_count for r in warehouse.staging_load(spark, sf001, wdir).collect()}
    want = {t: pq.ParquetFile(os.path.join(sf001, f"{t}.parquet")).metadata.num_rows for t in STAGING_TABLES}
    assert got == want


def test_missing_extract_keeps_previous_staging(spark, sf001):
    src = _copy_source(sf001)
    wdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse.staging_load(spark, src, wdir)
    before = warehouse.staging_dir(spark, wdir)
    os.remove(os.path.join(src, "products.parquet"))
    with pytest.raises(FileNotFoundError):
        warehouse.staging_load(spark, src, wdir)
    assert warehouse.staging_dir(spark, wdir) == before


def test_unreadable_value_fails_whole_load(spark, sf001):
    src = _copy_source(sf001)
    wdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse.staging_load(spark, src, wdir)
    before = warehouse.staging_dir(spark, wdir)
    # made up for the test: an order line whose quantity is text
    bad = pa.table({"order_detail_id": [1], "order_id": [1], "product_id": [1], "quantity": ["three"],
                    "unit_price": ["1.00"], "discount": ["0.00"], "revenue": ["3.00"]})
    pq.write_table(bad, os.path.join(src, "order_details.parquet"))
    with pytest.raises(Exception):
        warehouse.staging_load(spark, src, wdir)
    assert warehouse.staging_dir(spark, wdir) == before


def test_warehouse_load_twice_gives_same_tables(spark, sf001):
    wdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(tuple(r) for r in warehouse.warehouse_load(spark, sf001, wdir).collect())
    wh1 = warehouse.Warehouse(spark, wdir)
    cust1 = sorted(tuple(r) for r in wh1.dim("dim_customer").collect())
    second = sorted(tuple(r) for r in warehouse.warehouse_load(spark, sf001, wdir).collect())
    wh2 = warehouse.Warehouse(spark, wdir)
    assert first == second and len(first) == 7
    assert wh1.run != wh2.run
    assert cust1 == sorted(tuple(r) for r in wh2.dim("dim_customer").collect())
    assert sorted(map(tuple, wh1.fact.collect())) == sorted(map(tuple, wh2.fact.collect()))


def test_csv_extracts_bind_by_position(spark, sf001):
    """CSV extracts with other header names still load by column position."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in STAGING_TABLES:
        df = spark.read.parquet(os.path.join(sf001, f"{t}.parquet"))
        renamed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
        renamed.coalesce(1).write.option("header", True).csv(os.path.join(src, f"{t}.csv"))
    wdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.table_name: r.row_count for r in warehouse.staging_load(spark, src, wdir, fmt="csv").collect()}
    want = {t: pq.ParquetFile(os.path.join(sf001, f"{t}.parquet")).metadata.num_rows for t in STAGING_TABLES}
    assert got == want
    staged = spark.read.parquet(warehouse.staging_dir(spark, wdir) + "/order_details")
    assert dict(staged.dtypes)["revenue"] == "decimal(14,2)"


def test_repeated_rows_are_removed_after_the_shuffle(spark):
    """A file split's distinct rows do not fit into a task's memory, so none are gathered before rows are dealt out."""
    rows = [(1, 10, "a"), (1, 10, "a"), (1, None, "a"), (1, None, "a"), (2, 10, None), (1, 10, "b")]
    distinct = star.distinct_rows(spark.createDataFrame(rows, "id long, amount long, note string"))
    assert sorted(map(str, map(tuple, distinct.collect()))) == sorted(map(str, set(rows)))
    assert_no_aggregate_below_shuffle(distinct)


def test_product_orders_are_counted_after_the_shuffle(spark):
    rows = [(1, 10, 2), (1, 10, 3), (1, 11, 1), (2, 10, 5), (None, 12, 1)]
    fact = spark.createDataFrame(rows, "product_id long, order_id long, quantity int").selectExpr(
        "*", "CAST(quantity AS decimal(14,2)) AS revenue", "CAST(1 AS decimal(18,2)) AS cost", "CAST(2 AS decimal(18,2)) AS profit")
    totals = products.product_totals(fact)
    assert {tuple(r)[:4] for r in totals.collect()} == {(1, 2, 6, 6), (2, 1, 5, 5), (None, 1, 1, 1)}
    assert_no_aggregate_below_shuffle(totals)


def assert_no_aggregate_below_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    lowest = plan.rindex("Exchange hashpartitioning")
    assert "Aggregate" in plan[:lowest] and "Aggregate" not in plan[lowest:]
