"""Dense surrogate keys without a single-partition window.

Ids are cut into ranges at approximate quantiles; each range is numbered by a
window partitioned on the range, and the ranges are offset by the counts of
the ranges before them. The result equals a global row_number ordered by id,
but the work is spread over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _range_bounds(df: DataFrame, id_col: str, ranges: int) -> list:
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.approxQuantile(id_col, probs, 0.001)
    return sorted(set(bounds))


def dense_keys(df: DataFrame, id_col: str, key_col: str, start: int = 0,
               ranges: int | None = None) -> DataFrame:
    """Add key_col = start + rank of id_col (1-based, ids must be distinct)."""
    spark: SparkSession = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(df.select(id_col), id_col, ranges)
    if bounds:
        arr = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(arr, lambda b: b < F.col(id_col).cast("double")))
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("_range", bucket)
    counts = (tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_range", "_offset")
    local = F.row_number().over(Window.partitionBy("_range").orderBy(id_col))
    return (tagged.withColumn("_local", local)
            .join(F.broadcast(offsets), "_range")
            .withColumn(key_col, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_offset", "_local"))
