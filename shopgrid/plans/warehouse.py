"""Staging load and the nightly warehouse job, published all together or not at all.

Layout below a warehouse folder::

    staging/<run>/<extract>/         parquet, one folder per extract
    staging/CURRENT                  name of the published staging run
    tables/<run>/<table>/            dims, dim_date, fact_sales (by year/month), rejected_lines
    tables/CURRENT                   the published warehouse run and the state of the extracts it was built from
    derived/<run>/<name>/            marts, features and segments written from that run

A run writes into a fresh folder and then replaces the small CURRENT file;
readers follow CURRENT, so they see the old or the new tables, never a mix. A
failed step leaves CURRENT, and so the published tables, untouched.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.plans import star
from shopgrid.session import file_states, fit_shuffles, job_dir, read_text, ship_package, write_text_atomic
from shopgrid.sources.extracts import extract_path, read_extract
from shopgrid.sources.schemas import ALL_SCHEMAS, STAGING_TABLES

WAREHOUSE_TABLES = ["dim_category", "dim_supplier", "dim_employee", "dim_customer",
                    "dim_product", "dim_date", "fact_sales"]


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def source_fingerprint(source_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]


def default_warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Lasting warehouse folder for a source, below the session's checkpoint dir."""
    return job_dir(spark, "warehouse", source_fingerprint(source_dir))


def source_state(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> str:
    """Sizes and times of the extracts in short, to notice new ones under the same path."""
    states = file_states(spark, [extract_path(source_dir, name, fmt) for name in ALL_SCHEMAS])
    return hashlib.sha1(repr(states).encode()).hexdigest()[:12]


# ---------------------------------------------------------------- staging

def staging_load(spark: SparkSession, source_dir: str, warehouse_dir: str,
                 fmt: str = "parquet") -> DataFrame:
    """Load the seven extracts into a new staging run and publish it.

    Every extract is read with its fixed schema (positional, ANSI casts, so a
    bad value fails the job). All seven are written before CURRENT moves; a
    missing extract or a bad value leaves the previous staging published.
    Returns (table_name, row_count), counts of rows read, repeats included.
    """
    frames = {name: read_extract(spark, source_dir, name, fmt) for name in STAGING_TABLES}
    run = new_run_id()
    base = f"{warehouse_dir}/staging/{run}"
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    write_text_atomic(spark, f"{warehouse_dir}/staging/CURRENT", run)
    return staging_counts(spark, warehouse_dir)


def staging_dir(spark: SparkSession, warehouse_dir: str) -> str | None:
    run = read_text(spark, f"{warehouse_dir}/staging/CURRENT")
    return f"{warehouse_dir}/staging/{run.strip()}" if run else None


def staging_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    base = staging_dir(spark, warehouse_dir)
    parts = [spark.read.parquet(f"{base}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in STAGING_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- warehouse

class Warehouse:
    """Published warehouse tables of one folder, read by their names in the session's catalog."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.root = warehouse_dir
        run, *state = (read_text(spark, f"{warehouse_dir}/tables/CURRENT") or "").split()[:2] or [None]
        self.run = run
        self.source_state = state[0] if state else None

    @property
    def published(self) -> bool:
        return self.run is not None

    @property
    def database(self) -> str:
        """The catalog database of this run's tables; a later run has its own, so readers never see a mix."""
        return f"shopgrid_{hashlib.sha1(self.root.encode()).hexdigest()[:10]}_{re.sub('[^a-z0-9]', '_', (self.run or '').lower())}"

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{self.run}/{table}"

    def table(self, name: str) -> DataFrame:
        if not self.published:
            raise FileNotFoundError(f"no published warehouse in {self.root}")
        named = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(named):
            analyze_tables(self.spark, self)
        df = self.spark.table(named)
        return df.select(*star.FACT_COLUMNS) if name == "fact_sales" else df

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    def dim(self, name: str) -> DataFrame:
        return self.table(name)

    @property
    def rejected(self) -> DataFrame:
        """The quarantined order lines of this run."""
        return self.spark.read.parquet(self.path("rejected_lines"))

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table made from this run's tables: written on first use, then read by every later job.

        The pointer file appears after the table is complete, so a stopped write is never read.
        """
        folder = f"{self.root}/derived/{self.run}"
        written = read_text(self.spark, f"{folder}/{name}.CURRENT")
        if written is None:
            written = f"{name}-{uuid.uuid4().hex[:8]}"
            build().write.mode("errorifexists").parquet(f"{folder}/{written}")
            write_text_atomic(self.spark, f"{folder}/{name}.CURRENT", written)
        return self.spark.read.parquet(f"{folder}/{written.strip()}")


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by year and month of order_date.

    Rows are first range-partitioned on date, order and line: tasks stay even
    in size, also when one order has most lines, and each covers a short run of days, so it writes into one
    or two month folders instead of every task writing a small file into
    every month. The ranges are found by a pass of their own over the rows, so
    callers keep joined rows on disk for the write.
    """
    (fact.repartitionByRange("order_date", "order_id", "order_detail_id")
     .withColumn("order_year", F.year("order_date"))
     .withColumn("order_month", F.month("order_date"))
     .write.mode("errorifexists").partitionBy("order_year", "order_month").parquet(path))


def build_warehouse(spark: SparkSession, x: star.Extracts, previous: Warehouse | None,
                    warehouse_dir: str, state: str = "") -> Warehouse:
    """Merge dims into the previous ones, extend the calendar, rebuild the fact, publish.

    The dimensions are merged side by side while the order lines are judged
    once, for both the fact and the quarantine table.
    """
    old = previous if previous is not None and previous.published else None
    run = new_run_id()
    base = f"{warehouse_dir}/tables/{run}"
    merges = {
        "dim_category": star.merge_dim_category, "dim_supplier": star.merge_dim_supplier, "dim_employee": star.merge_dim_employee,
        "dim_customer": star.merge_dim_customer, "dim_product": star.merge_dim_product, "dim_date": star.load_dim_date}

    def write_dim(name: str) -> None:
        merges[name](x, old.dim(name) if old else None).write.mode("errorifexists").parquet(f"{base}/{name}")

    def write_lines() -> None:
        judged = star.judged_lines(x).persist(StorageLevel.DISK_ONLY)
        try:
            write_fact(star.fact_lines(judged), f"{base}/fact_sales")
            star.rejected_lines(judged).write.mode("errorifexists").parquet(f"{base}/rejected_lines")
        finally:
            judged.unpersist()

    with ThreadPoolExecutor(4) as pool:
        for done in [pool.submit(write_lines), *(pool.submit(write_dim, name) for name in merges)]:
            done.result()
    write_text_atomic(spark, f"{warehouse_dir}/tables/CURRENT", f"{run}\n{state}\n")
    wh = Warehouse(spark, warehouse_dir)
    analyze_tables(spark, wh)
    return wh


def analyze_tables(spark: SparkSession, wh: Warehouse, error: float = 0.05) -> None:
    """Name the published tables in the session's catalog and compute their column statistics.

    A lasting catalog keeps both, and later sessions find them there; in a
    catalog that ends with its session they are made again on first use. Joins
    are then planned with the statistics (cost-based optimisation is switched
    on). Distinct counts are sketches, with ``error`` as standard error.
    """
    spark.conf.set("spark.sql.cbo.enabled", "true")
    setting = "spark.sql.statistics.ndv.maxError"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(error))
    # the database folder sits beside the tables in the shared warehouse folder, not in the
    # session's default (driver-local) warehouse dir
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database} LOCATION '{wh.root}/catalog'")

    def analyze(name: str) -> None:
        named = f"{wh.database}.{name}"
        if not spark.catalog.tableExists(named):
            spark.sql(f"CREATE TABLE {named} USING parquet LOCATION '{wh.path(name)}'")
            if name == "fact_sales":
                spark.sql(f"ALTER TABLE {named} RECOVER PARTITIONS")
        spark.sql(f"ANALYZE TABLE {named} COMPUTE STATISTICS FOR COLUMNS {', '.join(table_columns(name))}")

    try:
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(analyze, reversed(WAREHOUSE_TABLES)))
    finally:
        spark.conf.set(setting, before)


def table_columns(name: str) -> list[str]:
    """The columns of a warehouse table in order."""
    if name in star.DIM_ATTRS:
        id_col, key_col, attrs = star.DIM_ATTRS[name]
        return [key_col, id_col, *attrs]
    return star.FACT_COLUMNS if name == "fact_sales" else star.DATE_COLUMNS


def column_stats(wh: Warehouse) -> DataFrame:
    """Refresh the statistics of all columns and report them as the catalog now has them for planning.

    Returns (table_name, column_name, row_count, null_count, distinct_count);
    the last has a standard error of about 1 %, the others are exact.
    """
    analyze_tables(wh.spark, wh, error=0.015)
    rows = []
    for name in WAREHOUSE_TABLES:
        named = f"{wh.database}.{name}"
        size = next(r.data_type for r in wh.spark.sql(f"DESCRIBE EXTENDED {named}").collect() if r.col_name == "Statistics")
        count = int(re.search(r"(\d+) rows", size)[1])
        for column in table_columns(name):
            found = {r.info_name: r.info_value for r in wh.spark.sql(f"DESCRIBE EXTENDED {named} {column}").collect()}
            rows.append((name, column, count, int(found["num_nulls"]), int(found["distinct_count"])))
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint")


def warehouse_counts(wh: Warehouse) -> DataFrame:
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load(spark: SparkSession, source_dir: str, warehouse_dir: str, fmt: str = "parquet") -> Warehouse:
    """Whole nightly job: staging, six dimension merges, calendar, fact, quarantine, statistics."""
    state = source_state(spark, source_dir, fmt)
    staging_load(spark, source_dir, warehouse_dir, fmt)
    staged = staging_dir(spark, warehouse_dir)
    x = star.Extracts(
        **{n: spark.read.parquet(f"{staged}/{n}") for n in STAGING_TABLES},
        customer_updates=read_extract(spark, source_dir, "customer_updates", fmt),
    )
    fit_shuffles(spark, x.order_details.count())
    return build_warehouse(spark, x, Warehouse(spark, warehouse_dir), warehouse_dir, state)


def warehouse_load(spark: SparkSession, source_dir: str, warehouse_dir: str,
                   fmt: str = "parquet") -> DataFrame:
    """Run the nightly job and return (table_name, row_count) of the seven published warehouse tables."""
    return warehouse_counts(load(spark, source_dir, warehouse_dir, fmt))


_PUBLISHED: dict[tuple[str, str, str], Warehouse] = {}


def published(spark: SparkSession, source_dir: str) -> Warehouse:
    """The lasting warehouse of source_dir, brought up to date when its extracts have changed.

    Reports read the written star instead of re-planning the ETL, so the
    lines×orders join runs once for each change of the extracts, however many
    reports and sessions follow. Surrogate keys live on from load to load.
    """
    ship_package(spark)
    state = source_state(spark, source_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), state)
    wh = _PUBLISHED.get(key)
    if wh is None:
        wdir = default_warehouse_dir(spark, source_dir)
        wh = Warehouse(spark, wdir)
        fit_shuffles(spark, spark.read.parquet(extract_path(source_dir, "order_details")).count())
        if wh.source_state != state:
            wh = build_warehouse(spark, star.Extracts.read(spark, source_dir), wh, wdir, state)
        _PUBLISHED[key] = wh
    return wh
