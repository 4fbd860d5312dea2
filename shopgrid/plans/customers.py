"""Customer reports and the customer performance mart.

All of them start from one per-customer aggregate of the fact
(`sales.customer_totals`), joined to the customer dimension afterwards, so the
join sees one row per customer instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.functions.measures import money_out, ratio2
from shopgrid.plans.sales import customer_totals
from shopgrid.plans.star_sql import money_sql, ratio2_sql, with_star


def _with_customer(fact: DataFrame, dim_customer: DataFrame, cols: list[str]) -> DataFrame:
    dims = dim_customer.select("customer_id", *cols)
    return customer_totals(fact).join(dims, "customer_id")


def customer_performance(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return customer_mart(customer_totals(fact), dim_customer)


def customer_mart(totals: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The customer mart from the customers' totals."""
    t = totals.join(dim_customer.select("customer_id", "gender", "country", "city"), "customer_id")
    return t.select("customer_id", "gender", "country", "city",
                    F.col("orders").cast("bigint").alias("orders"),
                    F.col("units").alias("units_bought"),
                    money_out("r").alias("revenue"), money_out("c").alias("cost"),
                    money_out("p").alias("profit"),
                    ratio2("r", "orders").alias("average_order_value"),
                    "first_order_date", "last_order_date")


def customer_report(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    t = _with_customer(fact, dim_customer, ["first_name", "last_name", "country", "city"])
    return t.select("customer_id", "first_name", "last_name", "country", "city",
                    F.col("orders").cast("bigint").alias("orders"),
                    F.col("units").alias("units_bought"),
                    money_out("r").alias("revenue"), money_out("p").alias("profit"),
                    ratio2("r", "orders").alias("average_order_value"))


def top_customers(fact: DataFrame, dim_customer: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest rounded revenue; ties by smaller id."""
    rep = customer_report(fact, dim_customer)
    top = rep.orderBy(F.col("revenue").desc_nulls_last(), "customer_id").limit(n)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), "customer_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "first_name",
                      "last_name", "country", "orders", "revenue", "profit")


def customers_by_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every customer of the dimension counts, with or without orders."""
    totals = customer_totals(fact)
    j = dim_customer.select("customer_id", "country").join(totals, "customer_id", "left")
    g = j.groupBy("country").agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("o"),
                                 F.sum("r").alias("r"), F.sum("p").alias("p"))
    return g.select("country", F.col("customers").cast("bigint"), F.col("o").cast("bigint").alias("orders"),
                    money_out("r").alias("revenue"), money_out("p").alias("profit")
                    ).orderBy(F.col("revenue").desc_nulls_first(), F.col("country").asc_nulls_first())


def customer_lifetime(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    t = _with_customer(fact, dim_customer, ["first_name", "last_name"])
    return t.select("customer_id", "first_name", "last_name", "first_order_date", "last_order_date",
                    F.col("orders").cast("bigint").alias("order_count"),
                    money_out("r").alias("lifetime_revenue"), money_out("p").alias("lifetime_profit"))


def order_frequency(fact: DataFrame) -> DataFrame:
    t = customer_totals(fact)
    return (t.groupBy(F.col("orders").cast("bigint").alias("order_count"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")).orderBy("order_count"))


def rfm_base(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    t = _with_customer(fact, dim_customer, ["first_name", "last_name"])
    return t.select("customer_id", "first_name", "last_name", "last_order_date",
                    F.col("orders").cast("bigint").alias("frequency"), money_out("r").alias("monetary"))


_PER_CUSTOMER = """
pc AS (SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
              CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS r, sum(cost) AS c, sum(profit) AS p,
              min(order_date) AS first_order_date, max(order_date) AS last_order_date
       FROM fact GROUP BY customer_id)"""

CUSTOMER_PERFORMANCE_SQL = with_star(f"""
SELECT pc.customer_id, c.gender, c.country, c.city, orders, units AS units_bought,
       {money_sql('r')} AS revenue, {money_sql('c')} AS cost, {money_sql('p')} AS profit,
       {ratio2_sql('r', 'orders')} AS average_order_value, first_order_date, last_order_date
FROM pc JOIN dim_customer c ON pc.customer_id = c.customer_id""", ctes=_PER_CUSTOMER)

CUSTOMER_REPORT_SQL = with_star(f"""
SELECT pc.customer_id, c.first_name, c.last_name, c.country, c.city, orders, units AS units_bought,
       {money_sql('r')} AS revenue, {money_sql('p')} AS profit,
       {ratio2_sql('r', 'orders')} AS average_order_value
FROM pc JOIN dim_customer c ON pc.customer_id = c.customer_id""", ctes=_PER_CUSTOMER)

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, first_name, last_name, country, orders, revenue, profit
FROM ({CUSTOMER_REPORT_SQL}) ORDER BY revenue DESC, customer_id LIMIT 20"""

CUSTOMERS_BY_COUNTRY_SQL = with_star(f"""
SELECT c.country, CAST(count(*) AS BIGINT) AS customers, CAST(sum(pc.orders) AS BIGINT) AS orders,
       {money_sql('sum(pc.r)')} AS revenue, {money_sql('sum(pc.p)')} AS profit
FROM dim_customer c LEFT JOIN pc ON c.customer_id = pc.customer_id
GROUP BY c.country ORDER BY revenue DESC NULLS FIRST, c.country NULLS FIRST""", ctes=_PER_CUSTOMER)

CUSTOMER_LIFETIME_SQL = with_star(f"""
SELECT pc.customer_id, c.first_name, c.last_name, first_order_date, last_order_date,
       orders AS order_count, {money_sql('r')} AS lifetime_revenue, {money_sql('p')} AS lifetime_profit
FROM pc JOIN dim_customer c ON pc.customer_id = c.customer_id""", ctes=_PER_CUSTOMER)

ORDER_FREQUENCY_SQL = with_star("""
SELECT orders AS order_count, CAST(count(*) AS BIGINT) AS customers FROM pc GROUP BY orders ORDER BY 1""",
                                ctes=_PER_CUSTOMER)

RFM_BASE_SQL = with_star(f"""
SELECT pc.customer_id, c.first_name, c.last_name, last_order_date, orders AS frequency,
       {money_sql('r')} AS monetary
FROM pc JOIN dim_customer c ON pc.customer_id = c.customer_id""", ctes=_PER_CUSTOMER)
