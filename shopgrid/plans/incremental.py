"""Incremental, restartable load of the sales fact.

The fact folder holds one sub-folder per load run, each partitioned by year
and month of order_date, an index of the orders in each run, and a manifest
listing the runs whose writes finished. Readers read only listed runs. A run
writes the lines of every order not yet in any listed run (including late
orders dated in months written before), then adds itself to the manifest; the
manifest is replaced in one step, so a stopped run leaves no visible rows and
the next run simply redoes its work. A full rebuild writes one run and a
manifest naming only it.

The index is a bitmap of order ids: about one bit for each order in the fact. A
load finds its new orders there, without reading the fact, and joins only
their lines.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.plans import star
from shopgrid.plans.warehouse import new_run_id, write_fact
from shopgrid.session import read_text, write_text_atomic

MANIFEST = "_committed_runs"


def committed_runs(spark: SparkSession, fact_dir: str) -> list[str]:
    text = read_text(spark, f"{fact_dir}/{MANIFEST}")
    return [r for r in (text or "").splitlines() if r.strip()]


def read_runs(spark: SparkSession, fact_dir: str, runs: list[str]) -> DataFrame:
    """The fact lines that the given runs wrote."""
    paths = [f"{fact_dir}/run={r}" for r in runs]
    return spark.read.option("basePath", fact_dir).parquet(*paths).select(*star.FACT_COLUMNS)


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame | None:
    runs = committed_runs(spark, fact_dir)
    return read_runs(spark, fact_dir, runs) if runs else None


# ---------------------------------------------------------------- index of loaded orders

def order_bitmaps(orders: DataFrame) -> DataFrame:
    """(block, ids): a bitmap of the order ids in each block of 32,768 consecutive ids."""
    return orders.groupBy(F.bitmap_bucket_number("order_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("ids"))


def _has_bit(bitmap: str, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(F.col(bitmap), (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1


def orders_not_loaded(orders: DataFrame, fact_dir: str) -> DataFrame:
    """The orders that no committed run has lines of."""
    spark = orders.sparkSession
    runs = committed_runs(spark, fact_dir)
    if not runs:
        return orders
    loaded = (spark.read.parquet(*[f"{fact_dir}/_orders/{r}" for r in runs])
              .groupBy("block").agg(F.bitmap_or_agg("ids").alias("ids")))
    return (orders.withColumn("block", F.bitmap_bucket_number("order_id")).join(loaded, "block", "left")
            .filter(~F.coalesce(_has_bit("ids", F.bitmap_bit_position("order_id")), F.lit(False)))
            .select(*orders.columns))


def narrowed(x: star.Extracts, orders: DataFrame) -> star.Extracts:
    """The extracts with these orders and their lines only."""
    return replace(x, store_orders=orders, order_details=x.order_details.join(orders.select("order_id"), "order_id", "left_semi"))


# ---------------------------------------------------------------- loads

def _write_run(fact: DataFrame, fact_dir: str, run: str) -> None:
    write_fact(fact, f"{fact_dir}/run={run}")
    if written := _written(fact.sparkSession, fact_dir, run):
        order_bitmaps(written).write.mode("errorifexists").parquet(f"{fact_dir}/_orders/{run}")


def _written(spark: SparkSession, fact_dir: str, run: str) -> DataFrame | None:
    """The order ids of a run's lines; None if it had no lines and so wrote no file."""
    written = spark.read.schema("order_id bigint").option("recursiveFileLookup", True).parquet(f"{fact_dir}/run={run}")
    return None if written.isEmpty() else written


def load_increment(spark: SparkSession, x: star.Extracts, fact_dir: str,
                   max_order_id: int | None = None) -> int:
    """Append the lines of orders not yet loaded (optionally only orders ≤ max_order_id).

    Orders without a valid line are not in the fact, so each load tries them
    again, as a missing product or customer may have arrived meanwhile.
    Returns the number of orders added.
    """
    orders = x.store_orders if max_order_id is None else x.store_orders.filter(F.col("order_id") <= max_order_id)
    new = orders_not_loaded(orders, fact_dir).persist(StorageLevel.DISK_ONLY)
    lines = star.build_fact_sales(narrowed(x, new)).persist(StorageLevel.DISK_ONLY)
    run = new_run_id()
    try:
        _write_run(lines, fact_dir, run)
    finally:
        lines.unpersist()
        new.unpersist()
    written = _written(spark, fact_dir, run)
    if written is None:
        return 0
    write_text_atomic(spark, f"{fact_dir}/{MANIFEST}", "\n".join(committed_runs(spark, fact_dir) + [run]) + "\n")
    return written.agg(F.countDistinct("order_id")).first()[0]


def rebuild(spark: SparkSession, x: star.Extracts, fact_dir: str) -> None:
    run = new_run_id()
    lines = star.build_fact_sales(x).persist(StorageLevel.DISK_ONLY)
    try:
        _write_run(lines, fact_dir, run)
    finally:
        lines.unpersist()
    write_text_atomic(spark, f"{fact_dir}/{MANIFEST}", run + "\n")
