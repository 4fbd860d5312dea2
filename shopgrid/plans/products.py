"""Product, category and supplier reports and the product performance mart.

Products, categories and suppliers are fixed-size dimensions, broadcast behind
a row-count check; the fact is aggregated per product before any attribute is
attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.functions.measures import money_out, ratio2
from shopgrid.plans.star_sql import money_sql, ratio2_sql, with_star

PRODUCT_COLUMNS = ["product_id", "product_name", "category_id", "category_name", "supplier_id",
                   "supplier_name", "orders", "units_sold", "revenue", "cost", "profit",
                   "profit_margin_percent"]


def product_totals(fact: DataFrame) -> DataFrame:
    """Per product with lines: distinct orders, units and DECIMAL sums.

    Nearly every line has a product and order of its own, so lines are dealt
    out by both before orders are counted; a task then holds its share of the
    pairs, not all those of a file split.
    """
    return fact.repartition("product_id", "order_id").groupBy("product_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("revenue").alias("r"), F.sum("cost").alias("c"), F.sum("profit").alias("p"))


def product_attributes(dim_product: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    cats = categories.select("category_id", "category_name")
    sups = suppliers.select("supplier_id", "supplier_name",
                                              F.col("country").alias("supplier_country"))
    return (dim_product.select("product_id", "product_name", "category_id", "supplier_id")
            .join(cats, "category_id", "left").join(sups, "supplier_id", "left"))


def product_report(fact: DataFrame, dim_product: DataFrame, categories: DataFrame,
                   suppliers: DataFrame) -> DataFrame:
    return product_mart(product_totals(fact), dim_product, categories, suppliers)


def product_mart(totals: DataFrame, dim_product: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The product report and mart from the products' totals."""
    t = totals.join(product_attributes(dim_product, categories, suppliers), "product_id")
    return t.select("product_id", "product_name", "category_id", "category_name", "supplier_id",
                    "supplier_name", F.col("orders").cast("bigint").alias("orders"), "units_sold",
                    money_out("r").alias("revenue"), money_out("c").alias("cost"),
                    money_out("p").alias("profit"),
                    ratio2("p", "r", 100).alias("profit_margin_percent"))


def _top(report: DataFrame, by: str, n: int) -> DataFrame:
    order = [F.col(by).desc_nulls_last(), F.col("product_id")]
    top = report.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *PRODUCT_COLUMNS)


def top_products_revenue(report: DataFrame, n: int = 20) -> DataFrame:
    return _top(report, "revenue", n)


def top_products_profit(report: DataFrame, n: int = 20) -> DataFrame:
    return _top(report, "profit", n)


def _with_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return fact.join(dim_product.select("product_id", "category_id", "supplier_id"),
                     "product_id")


def category_report(fact: DataFrame, dim_product: DataFrame, categories: DataFrame) -> DataFrame:
    g = _with_category(fact, dim_product).groupBy("category_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").alias("r"), F.sum("profit").alias("p"))
    cats = categories.select("category_id", "category_name")
    return g.join(cats, "category_id", "left").select(
        "category_id", "category_name", F.col("products").cast("bigint"), "units_sold",
        F.col("orders").cast("bigint"), money_out("r").alias("revenue"), money_out("p").alias("profit"),
        ratio2("p", "r", 100).alias("profit_margin_percent"))


def supplier_report(fact: DataFrame, dim_product: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_product = product_totals(fact).join(
        dim_product.select("product_id", "supplier_id"), "product_id")
    g = per_product.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units_sold").alias("units_sold"),
        F.sum("r").alias("r"), F.sum("p").alias("p"))
    sups = suppliers.select("supplier_id", "supplier_name", "country")
    return g.join(sups, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "country", F.col("products").cast("bigint"),
        F.col("units_sold").cast("bigint"), money_out("r").alias("revenue"), money_out("p").alias("profit"))


def category_year(fact: DataFrame, dim_product: DataFrame, categories: DataFrame) -> DataFrame:
    g = _with_category(fact, dim_product).groupBy(
        F.year("order_date").alias("year_number"), "category_id").agg(
        F.sum("revenue").alias("r"), F.sum("profit").alias("p"),
        F.sum("quantity").cast("bigint").alias("units_sold"))
    cats = categories.select("category_id", "category_name")
    return g.join(cats, "category_id", "left").select(
        "year_number", "category_id", "category_name", money_out("r").alias("revenue"),
        money_out("p").alias("profit"), "units_sold").orderBy("year_number", "category_id")


_PRODUCT = """
fp AS (SELECT f.*, p.category_id, p.supplier_id, p.product_name FROM fact f JOIN dim_product p USING (product_id))"""

PRODUCT_REPORT_SQL = with_star(f"""
SELECT fp.product_id, any_value(fp.product_name) AS product_name, fp.category_id,
       any_value(c.category_name) AS category_name, fp.supplier_id, any_value(s.supplier_name) AS supplier_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {money_sql('sum(revenue)')} AS revenue, {money_sql('sum(fp.cost)')} AS cost,
       {money_sql('sum(profit)')} AS profit,
       {ratio2_sql('sum(profit)', 'sum(revenue)', '100')} AS profit_margin_percent
FROM fp LEFT JOIN categories c ON fp.category_id = c.category_id
LEFT JOIN suppliers s ON fp.supplier_id = s.supplier_id
GROUP BY fp.product_id, fp.category_id, fp.supplier_id""", ctes=_PRODUCT)

TOP_PRODUCTS_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, *
FROM ({PRODUCT_REPORT_SQL}) ORDER BY revenue DESC, product_id LIMIT 20"""

TOP_PRODUCTS_PROFIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY profit DESC, product_id) AS INTEGER) AS rank, *
FROM ({PRODUCT_REPORT_SQL}) ORDER BY profit DESC, product_id LIMIT 20"""

CATEGORY_REPORT_SQL = with_star(f"""
SELECT fp.category_id, any_value(c.category_name) AS category_name,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       {money_sql('sum(revenue)')} AS revenue, {money_sql('sum(profit)')} AS profit,
       {ratio2_sql('sum(profit)', 'sum(revenue)', '100')} AS profit_margin_percent
FROM fp LEFT JOIN categories c ON fp.category_id = c.category_id GROUP BY fp.category_id""", ctes=_PRODUCT)

SUPPLIER_REPORT_SQL = with_star(f"""
SELECT fp.supplier_id, any_value(s.supplier_name) AS supplier_name, any_value(s.country) AS country,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {money_sql('sum(revenue)')} AS revenue, {money_sql('sum(profit)')} AS profit
FROM fp LEFT JOIN suppliers s ON fp.supplier_id = s.supplier_id GROUP BY fp.supplier_id""", ctes=_PRODUCT)

CATEGORY_YEAR_SQL = with_star(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year_number, fp.category_id, any_value(c.category_name) AS category_name,
       {money_sql('sum(revenue)')} AS revenue, {money_sql('sum(profit)')} AS profit,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fp LEFT JOIN categories c ON fp.category_id = c.category_id GROUP BY 1, 2 ORDER BY 1, 2""", ctes=_PRODUCT)
