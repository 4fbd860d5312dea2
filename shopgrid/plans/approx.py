"""Sketch-based monthly measures for fact tables too large for exact distinct counts.

`approx_count_distinct` is a HyperLogLog++ sketch merged across partitions
(relative standard deviation 1 %, so estimates stay within a few percent);
`percentile_approx` is a mergeable quantile summary whose rank error is at
most 1/accuracy of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_monthly_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    month = F.trunc("order_date", "month").alias("month_start")
    return (fact.groupBy(month)
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"),
                 F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders"))
            .orderBy("month_start"))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Order value = revenue of an order's lines; the fact is reduced to order grain first."""
    orders = (fact.groupBy("order_id", "order_date").agg(F.sum("revenue").alias("value"))
              .filter(F.col("value").isNotNull()))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = orders.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(q.alias("q"))
    return g.select("month_start", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")).orderBy("month_start")
