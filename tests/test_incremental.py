"""Incremental fact load: restart after a stop, run twice, never lose or double a line."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from shopgrid.plans import incremental, star


def test_restart_and_rerun_end_with_the_full_fact(spark, sf001):
    x = star.Extracts.read(spark, sf001)
    full = star.build_fact_sales(x)
    fact_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = x.store_orders.agg(F.percentile_approx("order_id", 0.3)).first()[0]
    incremental.load_increment(spark, x, fact_dir, max_order_id=cut)
    # a stopped run: its folder is written but it never reached the manifest
    incremental._write_run(full.filter(F.col("order_id") > cut), fact_dir, "stopped")
    assert incremental.read_fact(spark, fact_dir).filter(F.col("order_id") > cut).count() == 0
    incremental.load_increment(spark, x, fact_dir)
    assert incremental.load_increment(spark, x, fact_dir) == 0
    got = incremental.read_fact(spark, fact_dir)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, full.collect()))


def test_rebuild_replaces_everything(spark, sf001):
    x = star.Extracts.read(spark, sf001)
    fact_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incremental.load_increment(spark, x, fact_dir)
    incremental.rebuild(spark, x, fact_dir)
    assert len(incremental.committed_runs(spark, fact_dir)) == 1
    assert incremental.read_fact(spark, fact_dir).count() == star.build_fact_sales(x).count()
