"""Retention of customers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.functions.measures import money_out
from shopgrid.plans.star_sql import money_sql, with_star


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Buying customers and revenue of every cohort in each month since its first one.

    Lines are first reduced to a customer's months, so that even a customer with
    very many orders has only as many rows as the calendar has months. Months in
    which nobody of a cohort bought are listed with zeros, up to the last month
    with sales.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = fact.groupBy("customer_id", month).agg(F.sum("revenue").alias("revenue"))
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = lambda later: F.months_between(later, "cohort_month").cast("int")
    found = active.groupBy("cohort_month", since("month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    # one row for each cohort and month from here on
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    cohorts = (found.withColumn("last", last).filter("months_since = 0")
               .select("cohort_month", F.col("active_customers").alias("cohort_size"), F.explode(F.sequence(F.lit(0), since("last"))).alias("months_since")))
    buyers = F.coalesce("active_customers", F.lit(0))
    return (cohorts.join(found, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_size", buyers.alias("active_customers"),
                    (buyers / F.col("cohort_size") * 100).alias("retention_percent"),
                    F.coalesce(money_out("revenue"), F.lit(0.0)).alias("revenue"))
            .orderBy("cohort_month", "months_since"))


COHORT_RETENTION_SQL = with_star(f"""
SELECT c.cohort_month, CAST(s.months_since AS INTEGER) AS months_since, c.cohort_size,
       count(DISTINCT a.customer_id) AS active_customers,
       count(DISTINCT a.customer_id) / c.cohort_size * 100 AS retention_percent, coalesce({money_sql('sum(a.revenue)')}, 0) AS revenue
FROM (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1) c
CROSS JOIN LATERAL (SELECT unnest(generate_series(0, date_diff('month', c.cohort_month, (SELECT max(order_date) FROM fact)))) AS months_since) s
LEFT JOIN (SELECT f.customer_id, f.revenue, cohort_month, date_diff('month', cohort_month, f.order_date) AS months_since
           FROM fact f JOIN firsts USING (customer_id)) a ON a.cohort_month = c.cohort_month AND a.months_since = s.months_since
GROUP BY c.cohort_month, s.months_since, c.cohort_size""", ctes="firsts AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM fact GROUP BY 1)")
