"""Marts that follow the fact load by load, statistics in plans, and the lasting warehouse."""

import os
import shutil
import tempfile
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shopgrid.plans import customers, incremental, marts, products, sales, star, warehouse


def rows(df):
    return Counter(map(tuple, df.collect()))


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refreshed_marts_equal_marts_built_from_scratch(spark, sf001):
    x = star.Extracts.read(spark, sf001)
    root = fresh()
    load = lambda part: (incremental.load_increment(spark, part, f"{root}/fact"),
                         marts.refresh_marts(spark, f"{root}/fact", f"{root}/marts", marts.Dimensions.merged(part)))[1].collect()
    first = load(replace(x, store_orders=x.store_orders.filter("order_id % 4 <> 1"), customer_updates=x.customer_updates.limit(0)))
    assert [(r.mart, r.rows_before, r.rows_changed) for r in first] == [("daily", 0, 0), ("customer", 0, 0), ("product", 0, 0)]
    before = {name: marts.read_mart(spark, f"{root}/marts", name) for name in marts.MARTS}
    second = load(x)
    fact, dims = star.build_fact_sales(x), marts.Dimensions.merged(x)
    whole = {"daily": sales.sales_daily(fact), "customer": customers.customer_performance(fact, dims.customers),
             "product": products.product_report(fact, dims.products, dims.categories, dims.suppliers)}
    for report, name in zip(second, whole):
        key, measures = marts.MARTS[name].key, ["orders", "revenue", "cost", "profit"]
        old, new = ({r[key]: tuple(r[c] for c in measures) for r in df.collect()} for df in (before[name], whole[name]))
        assert rows(marts.read_mart(spark, f"{root}/marts", name)) == rows(whole[name])
        assert report.rows_before == len(old) and report.rows_after == len(new) == report.rows_before + report.rows_added
        assert report.rows_changed >= sum(old[k] != new[k] for k in old) > 0
    assert [(r.rows_added, r.rows_changed) for r in load(x)] == [(0, 0)] * 3
    incremental.rebuild(spark, x, f"{root}/fact")
    again = marts.refresh_marts(spark, f"{root}/fact", f"{root}/marts", dims).collect()
    assert [(r.rows_added, r.rows_changed) for r in again] == [(0, 0)] * 3


def test_a_failed_refresh_leaves_the_old_marts(spark, sf001):
    x = star.Extracts.read(spark, sf001)
    root = fresh()
    incremental.load_increment(spark, x, f"{root}/fact", max_order_id=100)
    dims = marts.Dimensions.merged(x)
    marts.refresh_marts(spark, f"{root}/fact", f"{root}/marts", dims)
    old = rows(marts.read_mart(spark, f"{root}/marts", "daily"))
    incremental.load_increment(spark, x, f"{root}/fact")
    broken = replace(dims, customers=dims.customers.withColumn("city", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        marts.refresh_marts(spark, f"{root}/fact", f"{root}/marts", broken)
    assert rows(marts.read_mart(spark, f"{root}/marts", "daily")) == old


def test_a_load_reads_the_lines_of_new_orders_only(spark, sf001):
    x = star.Extracts.read(spark, sf001)
    fact_dir = fresh()
    incremental.load_increment(spark, x, fact_dir, max_order_id=200)
    loaded = {r.order_id for r in incremental.read_fact(spark, fact_dir).select("order_id").distinct().collect()}
    new = incremental.orders_not_loaded(x.store_orders, fact_dir)
    assert {r.order_id for r in new.collect()} == {r.order_id for r in x.store_orders.collect()} - loaded
    lines = incremental.narrowed(x, new).order_details
    assert 0 < lines.count() < x.order_details.count()
    assert not {r.order_id for r in lines.collect()} & loaded


@pytest.mark.parametrize("ids", [[1, 8, 9, 32768, 32769, 10**15], [-5, 0, 7]])
def test_order_index_knows_exactly_its_ids(spark, ids):
    fact_dir = fresh()
    frame = lambda values: spark.createDataFrame([(i,) for i in values], "order_id long")
    incremental.order_bitmaps(frame(ids)).write.parquet(f"{fact_dir}/_orders/one")
    with open(f"{fact_dir}/{incremental.MANIFEST}", "w") as manifest:
        manifest.write("one\n")
    near = sorted({i + d for i in ids for d in range(-9, 10)})
    assert sorted(r.order_id for r in incremental.orders_not_loaded(frame(near), fact_dir).collect()) == sorted(set(near) - set(ids))


def test_fact_and_quarantine_together_are_the_distinct_lines(spark, sf001, odd):
    for source in (sf001, odd):
        x = star.Extracts.read(spark, source)
        judged = star.judged_lines(x).cache()
        shared = ["order_detail_id", "order_id", "product_id", "quantity", "unit_price", "discount", "revenue"]
        both = star.fact_lines(judged).select(*shared).union(star.rejected_lines(judged).select(*shared))
        assert rows(both) == rows(x.order_details.distinct())


@pytest.fixture()
def source(sf001):
    folder = fresh()
    for name in os.listdir(sf001):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(sf001, name), os.path.join(folder, name))
    return folder


def test_changed_extracts_are_merged_and_keys_live_on(spark, source):
    first = warehouse.published(spark, source)
    keys = {r.customer_id: r.customer_key for r in first.dim("dim_customer").collect()}
    assert warehouse.published(spark, source) is first
    customers_file = os.path.join(source, "customers.parquet")
    spark.read.parquet(customers_file).filter("customer_id % 2 = 0").unionByName(
        spark.read.parquet(customers_file).limit(1).withColumn("customer_id", F.lit(-7).cast("long"))).toPandas().to_parquet(customers_file)
    second = warehouse.published(spark, source)
    found = {r.customer_id: r.customer_key for r in second.dim("dim_customer").collect()}
    assert second.run != first.run and found.pop(-7) > max(keys.values()) and found == keys


def test_marts_are_written_once_and_read_afterwards(spark, source):
    wh = warehouse.published(spark, source)
    written = wh.derived("three", lambda: spark.range(3))
    assert written.count() == 3 and "three-" in written.inputFiles()[0]
    assert wh.derived("three", lambda: pytest.fail("made again")).count() == 3


def test_plans_use_the_column_statistics(spark, source):
    wh = warehouse.published(spark, source)
    stats = {(r.table_name, r.column_name): r for r in warehouse.column_stats(wh).collect()}
    fact = wh.fact.toPandas()
    for column in fact:
        found = stats["fact_sales", column]
        assert (found.row_count, found.null_count) == (len(fact), fact[column].isna().sum())
        assert abs(found.distinct_count - fact[column].nunique()) <= 0.05 * fact[column].nunique()
    assert all(r.null_count == 0 for (_, column), r in stats.items() if column.endswith("_key"))
    plan = spark.sql(f"EXPLAIN COST SELECT * FROM {wh.database}.fact_sales WHERE product_id = 1").first()[0]
    estimates = [int(float(part.split(")")[0].split(",")[0])) for part in plan.split("rowCount=")[1:]]
    # estimates are printed with three digits
    assert abs(max(estimates) - len(fact)) <= 0.005 * len(fact) and min(estimates) < len(fact) / 5
