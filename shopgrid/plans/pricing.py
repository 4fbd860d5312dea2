"""Where the money goes: from list price to profit per product, and revenue growth by its causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.plans.star_sql import with_star


def price_waterfall(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """List value, markdown, discount, billing difference, revenue, cost and profit of every product with lines.

    Lines with a missing figure are counted, but take no part in the sums. All
    sums are DECIMAL, so the steps add up exactly.
    """
    lines = fact.select("product_id", "quantity", "unit_price", "discount", "revenue", "cost", "profit").join(dim_product.select("product_id", "price"), "product_id")
    q, billed = F.col("quantity"), F.col("quantity") * F.col("unit_price")
    off = billed * F.col("discount")
    steps = {"list_value": q * F.col("price"), "markdown": q * (F.col("price") - F.col("unit_price")), "discount_value": off,
             "billing_difference": billed - off - F.col("revenue"), "revenue": F.col("revenue"), "cost": F.col("cost"), "profit": F.col("profit")}
    whole = q.isNotNull()
    for c in ("unit_price", "discount", "revenue", "price"):
        whole = whole & F.col(c).isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(whole, value)), F.lit(0)).cast("double")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~whole).alias("incomplete_lines"), *[total(value).alias(name) for name, value in steps.items()],
        F.count_if(whole & (F.col("revenue") < F.col("cost"))).alias("loss_lines"))


def revenue_bridge(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each category's change in revenue against the year before, by volume, price, and new and dropped products."""
    year = F.year("order_date").alias("year_number")
    sold = fact.groupBy("product_id", year).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    zero = lambda *names: [F.lit(0).alias(n) for n in names]
    now = sold.select("product_id", "year_number", "units", "revenue", *zero("units_before", "revenue_before"))
    before = sold.select("product_id", (F.col("year_number") + 1).alias("year_number"), *zero("units", "revenue"), F.col("units").alias("units_before"), F.col("revenue").alias("revenue_before"))
    both = now.union(before).groupBy("product_id", "year_number").agg(*[F.sum(c).cast("double").alias(c) for c in now.columns[2:]])
    change, known, sells = F.col("revenue") - F.col("revenue_before"), F.col("units_before") > 0, F.col("units") > 0
    volume = F.when(known & sells, (F.col("units") - F.col("units_before")) * F.try_divide("revenue_before", "units_before"))
    effects = {"volume_effect": volume, "price_effect": change - volume, "new_effect": F.when(~known, change), "dropped_effect": F.when(known & ~sells, change)}
    rows = both.join(dim_product.select("product_id", "category_id"), "product_id").groupBy("year_number", "category_id").agg(
        F.round(F.sum("revenue_before"), 2).alias("revenue_before"), F.round(F.sum("revenue"), 2).alias("revenue_now"),
        *[F.round(F.coalesce(F.sum(value), F.lit(0.0)), 4).alias(name) for name, value in effects.items()])
    # the first year has none before it, and after the last one nothing was sold yet
    years = Window.partitionBy()
    return (rows.withColumn("first", F.min("year_number").over(years)).withColumn("last", F.max("year_number").over(years))
            .filter("year_number > first and year_number < last").drop("first", "last").orderBy("year_number", "category_id"))


PRICE_WATERFALL_SQL = with_star("""
SELECT product_id, count(*) AS lines, count(*) FILTER (NOT whole) AS incomplete_lines,
       CAST(coalesce(sum(quantity * price) FILTER (whole), 0) AS DOUBLE) AS list_value,
       CAST(coalesce(sum(quantity * (price - unit_price)) FILTER (whole), 0) AS DOUBLE) AS markdown,
       CAST(coalesce(sum(quantity * unit_price * discount) FILTER (whole), 0) AS DOUBLE) AS discount_value,
       CAST(coalesce(sum(quantity * unit_price * (1 - discount) - revenue) FILTER (whole), 0) AS DOUBLE) AS billing_difference,
       CAST(coalesce(sum(revenue) FILTER (whole), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(cost) FILTER (whole), 0) AS DOUBLE) AS cost,
       CAST(coalesce(sum(profit) FILTER (whole), 0) AS DOUBLE) AS profit, count(*) FILTER (whole AND revenue < cost) AS loss_lines
FROM (SELECT f.*, p.price, quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL AND revenue IS NOT NULL AND p.price IS NOT NULL AS whole
      FROM fact f JOIN dim_product p USING (product_id)) GROUP BY product_id""")

REVENUE_BRIDGE_SQL = with_star("""
SELECT CAST(y AS INTEGER) AS year_number, category_id, round(CAST(sum(r0) AS DOUBLE), 2) AS revenue_before, round(CAST(sum(r1) AS DOUBLE), 2) AS revenue_now,
       round(coalesce(sum((u1 - u0) * r0 / u0) FILTER (u0 > 0 AND u1 > 0), 0), 4) AS volume_effect,
       round(coalesce(sum(r1 - r0 - (u1 - u0) * r0 / u0) FILTER (u0 > 0 AND u1 > 0), 0), 4) AS price_effect,
       round(CAST(coalesce(sum(r1 - r0) FILTER (u0 <= 0), 0) AS DOUBLE), 4) AS new_effect,
       round(CAST(coalesce(sum(r1 - r0) FILTER (u0 > 0 AND u1 <= 0), 0) AS DOUBLE), 4) AS dropped_effect
FROM (SELECT years.y, p.product_id, p.category_id, CAST(coalesce(b.u, 0) AS DOUBLE) AS u0, CAST(coalesce(b.r, 0) AS DOUBLE) AS r0,
             CAST(coalesce(a.u, 0) AS DOUBLE) AS u1, CAST(coalesce(a.r, 0) AS DOUBLE) AS r1
      FROM (SELECT unnest(generate_series((SELECT min(y) + 1 FROM sold), (SELECT max(y) FROM sold))) AS y) years CROSS JOIN dim_product p
      LEFT JOIN sold a ON a.product_id = p.product_id AND a.y = years.y LEFT JOIN sold b ON b.product_id = p.product_id AND b.y = years.y - 1
      WHERE a.product_id IS NOT NULL OR b.product_id IS NOT NULL)
GROUP BY ALL""", ctes="sold AS (SELECT product_id, year(order_date) AS y, sum(quantity) AS u, sum(revenue) AS r FROM fact GROUP BY 1, 2)")
