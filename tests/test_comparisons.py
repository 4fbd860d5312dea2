"""Model choice, interval coverage, seasonality per category and hot orders, on small hand-worked data."""

import datetime
import math
import os
import tempfile

from pyspark.sql import functions as F

from shopgrid.plans import decomposition, star, warehouse


def test_categories_are_decomposed_apart(spark):
    start = datetime.date(2020, 1, 1)
    value = lambda c, i: 100.0 * c + 40 * math.sin(2 * math.pi * i / 365)
    rows = [(c, start + datetime.timedelta(i), value(c, i)) for c in (1, 2) for i in range(800) if i % 50 or i == 0]
    rows += [(3, start, 5.0), (3, start + datetime.timedelta(2), 7.0), (None, start, 1.0), (3, start + datetime.timedelta(9), None)]
    found = decomposition.category_stl(spark.createDataFrame(rows, "category_id long, full_date date, revenue double")).cache()
    assert {r.category_id: r["count"] for r in found.groupBy("category_id").count().collect()} == {1: 800, 2: 800, 3: 3}
    whole = found.filter("category_id < 3")
    assert whole.filter("abs(trend + seasonal + resid - revenue) > 1e-6 or strength_label <> 'Strong'").count() == 0
    assert [(r.filled, r.revenue, r.trend, r.seasonality_strength, r.strength_label) for r in found.filter("category_id = 3").orderBy("full_date").collect()] == [
        (False, 5.0, None, None, None), (True, 6.0, None, None, None), (False, 7.0, None, None, None)]
    alone = decomposition.category_stl(spark.createDataFrame([r for r in rows if r[0] == 1], "category_id long, full_date date, revenue double"))
    assert alone.join(whole.select("category_id", "full_date", F.col("trend").alias("other")), ["category_id", "full_date"]).filter("abs(trend - other) > 1e-9").count() == 0


def test_an_order_with_most_lines_is_written_in_several_files(spark, sf001):
    x = star.Extracts.read(spark, sf001)
    fact = star.build_fact_sales(x)
    one = fact.limit(1).withColumn("order_detail_id", F.explode(F.expr("sequence(1L, 200000L)")))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fact")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # off: so few rows would all fit into one task
    spark.conf.set(merging, "false")
    try:
        warehouse.write_fact(fact.limit(100).union(one), path)
    finally:
        spark.conf.set(merging, "true")
    rows = spark.read.parquet(path).groupBy(F.input_file_name().alias("file")).count().collect()
    assert sum(r["count"] for r in rows) == 200_100
    assert max(r["count"] for r in rows) < 150_000
