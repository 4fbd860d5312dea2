"""Daily sales kept current while order lines and orders arrive as streams.

Both streams are mapped to one change schema and unioned into a single
streaming query, so one checkpoint tracks the progress of both. Each
micro-batch (in `foreachBatch`):

1. appends its lines and orders to the state tables, in a folder named after
   the batch id (a replayed batch overwrites its own folder, never doubles),
2. finds the days it touches: dates of new orders, and dates of the known
   orders of new lines (lines may arrive before or after their order; a late
   line waits in the state until its order arrives),
3. recomputes the months holding those days from the deduplicated state
   and overwrites just those month partitions of the daily table.

Late orders (dated far behind) therefore update days already written, no
watermark drops anything, and a restart resumes from the checkpoint with
every step idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.functions.measures import money_out
from shopgrid.session import fit_shuffles, path_exists
from shopgrid.sources.schemas import ALL_SCHEMAS

CHANGE_COLUMNS = ["kind", "order_detail_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                  "revenue", "customer_id", "employee_id", "order_date", "status"]
DAILY_COLUMNS = ["full_date", "orders", "units_sold", "revenue", "profit"]


def stream_source(path: str) -> str:
    """A streaming file-source path for a folder of files or for a single file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _changes(spark: SparkSession, lines_path: str, orders_path: str, max_files: int | None) -> DataFrame:
    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r

    lines = reader(ALL_SCHEMAS["order_details"]).parquet(stream_source(lines_path))
    orders = reader(ALL_SCHEMAS["store_orders"]).parquet(stream_source(orders_path))
    none = {c: F.lit(None) for c in CHANGE_COLUMNS}
    types = {**{f.name: f.dataType for f in ALL_SCHEMAS["order_details"].fields},
             **{f.name: f.dataType for f in ALL_SCHEMAS["store_orders"].fields}}

    def shape(df, kind):
        cols = []
        for c in CHANGE_COLUMNS:
            if c == "kind":
                cols.append(F.lit(kind).alias("kind"))
            elif c in df.columns:
                cols.append(F.col(c))
            else:
                cols.append(none[c].cast(types[c]).alias(c))
        return df.select(*cols)

    return shape(lines, "line").unionByName(shape(orders, "order"))


class DailySalesStream:
    """State, daily table and checkpoint folders of one streaming daily-sales job."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, customer_ids: DataFrame,
                 employee_ids: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.products = products.select("product_id", F.col("cost").alias("unit_cost"))
        self.customer_ids = customer_ids.select("customer_id").distinct()
        self.employee_ids = employee_ids.select("employee_id").distinct()

    @property
    def lines_dir(self):
        return f"{self.root}/state/lines"

    @property
    def orders_dir(self):
        return f"{self.root}/state/orders"

    @property
    def daily_dir(self):
        return f"{self.root}/daily"

    def _state(self, folder: str, kind: str) -> DataFrame:
        if not path_exists(self.spark, folder):
            return None
        return self.spark.read.parquet(folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = batch.filter(F.col("kind") == "line").select(*[f.name for f in ALL_SCHEMAS["order_details"].fields])
        orders = batch.filter(F.col("kind") == "order").select(*[f.name for f in ALL_SCHEMAS["store_orders"].fields])
        lines.write.mode("overwrite").parquet(f"{self.lines_dir}/batch={batch_id}")
        orders.write.mode("overwrite").parquet(f"{self.orders_dir}/batch={batch_id}")
        all_orders = self._state(self.orders_dir, "order").drop("batch").dropDuplicates(["order_id"])
        all_lines = self._state(self.lines_dir, "line").drop("batch")
        fit_shuffles(self.spark, all_lines.count())
        touched_orders = orders.select("order_id").unionByName(lines.select("order_id")).distinct()
        months = (all_orders.join(touched_orders, "order_id", "left_semi")
                  .filter(F.col("order_date").isNotNull())
                  .select(F.trunc(F.to_date("order_date"), "month").alias("month_start")).distinct())
        recomputed = self._months(all_lines, all_orders, months)
        (recomputed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_start").parquet(self.daily_dir))
        batch.unpersist()

    def _months(self, all_lines: DataFrame, all_orders: DataFrame, months: DataFrame) -> DataFrame:
        valid = (all_orders.filter(F.col("order_date").isNotNull())
                 .join(self.employee_ids, "employee_id", "left_semi")
                 .join(self.customer_ids, "customer_id", "left_semi")
                 .select("order_id", F.to_date("order_date").alias("full_date"))
                 .withColumn("month_start", F.trunc("full_date", "month"))
                 # one row per calendar month touched by the batch: bounded by the calendar, not the data
                 .join(F.broadcast(months), "month_start", "left_semi"))
        lines = (all_lines.join(valid.select("order_id"), "order_id", "left_semi")
                 .dropDuplicates())
        j = lines.join(self.products, "product_id").join(valid, "order_id")
        cost = (F.col("quantity") * F.col("unit_cost")).cast("decimal(18,2)")
        g = j.groupBy("month_start", "full_date").agg(
            F.countDistinct("order_id").cast("bigint").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("revenue").alias("r"), F.sum((F.col("revenue") - cost).cast("decimal(18,2)")).alias("p"))
        return g.select("full_date", "orders", "units_sold", money_out("r").alias("revenue"),
                        money_out("p").alias("profit"), "month_start")

    def run(self, lines_path: str, orders_path: str, max_files: int | None = None,
            stop_after_batches: int | None = None) -> None:
        """Process all input available now (or only a few batches, to simulate a stop)."""
        changes = _changes(self.spark, lines_path, orders_path, max_files)
        seen = {"n": 0}

        def handle(df, batch_id):
            if stop_after_batches is not None and seen["n"] >= stop_after_batches:
                raise _Stop()
            self.process(df, batch_id)
            seen["n"] += 1

        query = (changes.writeStream.foreachBatch(handle)
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        try:
            query.awaitTermination()
        except Exception:
            if stop_after_batches is None:
                raise
        finally:
            query.stop()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.daily_dir).select(*DAILY_COLUMNS).orderBy("full_date")


class _Stop(Exception):
    """Raised inside a batch to stop the query as a crash would."""
