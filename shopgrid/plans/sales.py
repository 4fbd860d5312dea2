"""Sales reports: daily mart, headline KPIs, month/year/status/country/employee views,
growth, seasonal contrasts and the KPI cube.

The fact is reduced once to day grain (`daily_totals`); an order has a single
date, so distinct orders per day add up to distinct orders per month, year or
overall, and every calendar report is a small aggregate of that table instead
of another pass over the lines.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.functions.measures import money_out, ratio2, safe_div
from shopgrid.plans.star_sql import money_sql, ratio2_sql, with_star


def daily_totals(fact: DataFrame) -> DataFrame:
    """(full_date, orders, units_sold, and DECIMAL revenue/cost/profit sums) per day."""
    return fact.groupBy(F.col("order_date").alias("full_date")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
    )


def sales_daily(fact: DataFrame) -> DataFrame:
    """Daily mart: one row per day with lines, calendar attributes and totals."""
    return daily_mart(daily_totals(fact))


def daily_mart(totals: DataFrame) -> DataFrame:
    """The daily mart from the days' totals."""
    day = F.col("full_date")
    return totals.select(
        "full_date",
        F.year(day).alias("year_number"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter_number"),
        F.col("orders").cast("bigint").alias("orders"),
        "units_sold",
        money_out("revenue").alias("revenue"),
        money_out("cost").alias("cost"),
        money_out("profit").alias("profit"),
        ratio2("profit", "revenue", 100).alias("profit_margin_percent"),
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    d = daily_totals(fact)
    return d.select("full_date", F.col("orders").cast("bigint").alias("orders"), "units_sold",
                    money_out("revenue").alias("revenue"),
                    money_out("profit").alias("profit")).orderBy("full_date")


def sales_kpis(fact: DataFrame) -> DataFrame:
    d = daily_totals(fact)
    t = d.agg(F.sum("orders").alias("o"), F.sum("units_sold").alias("u"), F.sum("revenue").alias("r"),
              F.sum("cost").alias("c"), F.sum("profit").alias("p"))
    return t.select(
        F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("u").cast("bigint").alias("units_sold"),
        money_out("r").alias("total_revenue"), money_out("c").alias("total_cost"),
        money_out("p").alias("total_profit"),
        ratio2("p", "r", 100).alias("profit_margin_percent"),
        ratio2("r", "o").alias("average_order_value"),
    )


def revenue_by_month(fact: DataFrame) -> DataFrame:
    d = daily_totals(fact)
    m = d.groupBy(F.year("full_date").alias("year_number"),
                  F.month("full_date").alias("month_number")).agg(
        F.sum("revenue").alias("r"), F.sum("profit").alias("p"), F.sum("orders").alias("o"))
    return m.select(
        "year_number", "month_number",
        F.date_format(F.make_date("year_number", "month_number", F.lit(1)), "MMMM").alias("month_name"),
        money_out("r").alias("revenue"), money_out("p").alias("profit"),
        F.col("o").cast("bigint").alias("orders"),
    ).orderBy("year_number", "month_number")


def _yearly(fact: DataFrame) -> DataFrame:
    d = daily_totals(fact)
    return d.groupBy(F.year("full_date").alias("year_number")).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("revenue").alias("r"), F.sum("profit").alias("p"))


def revenue_by_year(fact: DataFrame) -> DataFrame:
    y = _yearly(fact)
    return y.select("year_number", "orders", "units_sold", money_out("r").alias("revenue"),
                    money_out("p").alias("profit"),
                    ratio2("p", "r", 100).alias("profit_margin_percent")).orderBy("year_number")


def revenue_by_status(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("order_status").agg(F.countDistinct("order_id").alias("o"),
                                         F.sum("revenue").alias("r"), F.sum("profit").alias("p"))
    return g.select("order_status", F.col("o").cast("bigint").alias("orders"),
                    money_out("r").alias("revenue"), money_out("p").alias("profit"))


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per customer with lines: distinct orders, units, DECIMAL sums, first/last order date."""
    return fact.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").alias("r"), F.sum("cost").alias("c"), F.sum("profit").alias("p"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def revenue_by_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer country; orders of different customers never overlap, so
    per-customer distinct counts add up."""
    per_customer = customer_totals(fact).join(
        dim_customer.select("customer_id", "country"), "customer_id")
    g = per_customer.groupBy("country").agg(
        F.sum("orders").alias("o"), F.count(F.lit(1)).alias("customers"),
        F.sum("r").alias("r"), F.sum("p").alias("p"))
    return g.select("country", F.col("o").cast("bigint").alias("orders"),
                    F.col("customers").cast("bigint"), money_out("r").alias("revenue"),
                    money_out("p").alias("profit"))


def revenue_by_employee(fact: DataFrame, employees: DataFrame) -> DataFrame:
    g = fact.groupBy("employee_id").agg(F.countDistinct("order_id").alias("o"),
                                        F.sum("revenue").alias("r"), F.sum("profit").alias("p"))
    emp = employees.select("employee_id", "first_name", "last_name", "department")
    return g.join(emp, "employee_id").select(
        "employee_id", "first_name", "last_name", "department",
        F.col("o").cast("bigint").alias("orders"), money_out("r").alias("revenue"),
        money_out("p").alias("profit"))


def annual_growth(fact: DataFrame) -> DataFrame:
    y = _yearly(fact)
    w = Window.orderBy("year_number")
    prev_year = F.lag("year_number").over(w)
    prev_rev = F.lag("r").over(w)
    growth = F.when(prev_year == F.col("year_number") - 1,
                    ratio2(F.col("r") - prev_rev, prev_rev, 100))
    return y.select("year_number", "orders", money_out("r").alias("revenue"),
                    money_out("p").alias("profit"),
                    ratio2("r", "orders").alias("average_order_value"),
                    growth.alias("revenue_growth_percent")).orderBy("year_number")


def revenue_cagr(fact: DataFrame) -> DataFrame:
    y = _yearly(fact)
    t = y.agg(F.min("year_number").alias("fy"), F.max("year_number").alias("ly"),
              F.min_by("r", "year_number").alias("fr"), F.max_by("r", "year_number").alias("lr"))
    span = (F.col("ly") - F.col("fy")).cast("double")
    ratio = safe_div("lr", "fr")
    cagr = F.when((span > 0) & (F.col("fr") > 0),
                  F.round(((F.pow(ratio, F.lit(1.0) / span) - 1) * 100).cast("decimal(28,8)"), 2)
                  .cast("double"))
    return t.select(F.col("fy").cast("int").alias("first_year"), F.col("ly").cast("int").alias("last_year"),
                    money_out("fr").alias("first_revenue"), money_out("lr").alias("last_revenue"),
                    cagr.alias("cagr_percent"))


def status_mix(store_orders: DataFrame) -> DataFrame:
    """Share of orders per status; status compared trimmed and lower-cased."""
    orders = store_orders.dropDuplicates().select(
        "order_id", F.lower(F.trim("status")).alias("status"))
    g = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return g.select("status", F.col("orders").cast("bigint"),
                    ratio2(F.col("orders"), total, 100).alias("share_percent"))


def net_revenue(fact: DataFrame) -> DataFrame:
    lost = F.lower(F.trim("order_status")).isin("cancelled", "returned")
    keep = F.coalesce(~lost, F.lit(True))
    t = fact.agg(F.sum("revenue").alias("gr"), F.sum(F.when(keep, F.col("revenue"))).alias("nr"),
                 F.sum("profit").alias("gp"), F.sum(F.when(keep, F.col("profit"))).alias("np"))
    leak = F.coalesce(F.col("gr"), F.lit(0)) - F.coalesce(F.col("nr"), F.lit(0))
    return t.select(money_out("gr").alias("gross_revenue"), money_out("nr").alias("net_revenue"),
                    money_out(leak).alias("revenue_leak"), money_out("gp").alias("gross_profit"),
                    money_out("np").alias("net_profit"),
                    ratio2(leak, F.col("gr"), 100).alias("leak_percent"))


def kpi_cube(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """KPIs for every grouping set of (year, month, category, country).

    Distinct orders do not add up across categories (an order spans several),
    so the fact is first reduced to (order, category) grain for the sets that
    keep the category and to order grain for the sets that roll it up; within
    each, a row is one order, and `count(*)` is the distinct count. The cube
    then expands these reduced rows, never the lines.
    """
    prod = dim_product.select("product_id", "category_id")
    cust = dim_customer.select("customer_id", "country")
    base = (fact.join(prod, "product_id")
            .groupBy("order_id", "customer_id", F.year("order_date").alias("year_number"),
                     F.month("order_date").alias("month_number"), "category_id")
            .agg(F.sum("quantity").alias("u"), F.sum("revenue").alias("r"), F.sum("profit").alias("p"))
            .join(cust, "customer_id"))
    by_order = (base.groupBy("order_id", "year_number", "month_number", "country")
                .agg(F.sum("u").alias("u"), F.sum("r").alias("r"), F.sum("p").alias("p")))
    measures = [F.count(F.lit(1)).alias("o"), F.sum("u").alias("u"), F.sum("r").alias("r"),
                F.sum("p").alias("p")]
    others = ["year_number", "month_number", "country"]
    sets = [[c for c, keep in zip(others, mask) if keep] + ["category_id"]
            for mask in itertools.product([True, False], repeat=3)]
    with_cat = base.groupingSets(sets, "year_number", "month_number", "category_id", "country").agg(
        F.grouping_id().alias("grouping_id"), *measures)
    without_cat = by_order.cube("year_number", "month_number", "country").agg(
        (F.grouping("year_number") * 8 + F.grouping("month_number") * 4 + 2
         + F.grouping("country")).alias("grouping_id"), *measures)
    without_cat = without_cat.withColumn("category_id", F.lit(None).cast("bigint"))
    cols = [F.col("grouping_id").cast("int").alias("grouping_id"), "year_number", "month_number",
            "category_id", "country", F.col("o").cast("bigint").alias("orders"),
            F.col("u").cast("bigint").alias("units_sold"), money_out("r").alias("revenue"),
            money_out("p").alias("profit")]
    return with_cat.select(*cols).unionByName(without_cat.select(*cols))


def raw_vs_warehouse(order_details: DataFrame, store_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Yearly revenue of the raw lines of dated orders against the fact."""
    orders = (store_orders.dropDuplicates().filter(F.col("order_date").isNotNull())
              .select("order_id", F.year("order_date").alias("year_number")))
    lines = order_details.dropDuplicates().select("order_id", "revenue")
    raw = lines.join(orders, "order_id").groupBy("year_number").agg(F.sum("revenue").alias("raw"))
    fct = fact.groupBy(F.year("order_date").alias("year_number")).agg(F.sum("revenue").alias("fct"))
    j = raw.join(fct, "year_number", "full_outer")
    r = F.coalesce(F.col("raw"), F.lit(0))
    f = F.coalesce(F.col("fct"), F.lit(0))
    return j.select("year_number", money_out(r).alias("raw_revenue"), money_out(f).alias("fact_revenue"),
                    money_out(r - f).alias("difference"))


def peak_share(daily: DataFrame) -> DataFrame:
    """Seasonal contrasts over the daily mart."""
    month = F.col("month_number")
    dow = F.weekday("full_date")
    by_month = daily.groupBy("month_number").agg(F.avg("revenue").alias("m"))
    extremes = by_month.agg(F.max("m").alias("best"), F.min("m").alias("worst"))
    t = daily.agg(
        F.sum(F.when(month.isin(11, 12), F.col("revenue"))).alias("peak"),
        F.sum("revenue").alias("total"),
        F.avg(F.when(F.col("quarter_number") == 4, F.col("revenue"))).alias("q4"),
        F.avg(F.when(F.col("quarter_number") == 1, F.col("revenue"))).alias("q1"),
        F.avg(F.when(dow >= 5, F.col("revenue"))).alias("we"),
        F.avg(F.when(dow < 5, F.col("revenue"))).alias("wd"),
    )
    # both sides are single-row aggregates
    row = extremes.first()
    return t.select(
        (safe_div(F.coalesce(F.col("peak"), F.lit(0.0)), "total") * 100).alias("nov_dec_share_percent"),
        safe_div(F.lit(row["best"]), F.lit(row["worst"])).alias("best_worst_month_ratio"),
        ((safe_div("q4", "q1") - 1) * 100).alias("q4_vs_q1_percent"),
        ((safe_div("we", "wd") - 1) * 100).alias("weekend_vs_weekday_percent"),
    )


# ---------------------------------------------------------------- SQL statements of the reports

DAILY_SALES_SQL = with_star(
    "SELECT full_date, orders, units_sold, revenue, profit FROM daily ORDER BY full_date")

SALES_KPIS_SQL = with_star(f"""
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       {money_sql('sum(revenue)')} AS total_revenue, {money_sql('sum(cost)')} AS total_cost,
       {money_sql('sum(profit)')} AS total_profit,
       {ratio2_sql('sum(profit)', 'sum(revenue)', '100')} AS profit_margin_percent,
       {ratio2_sql('sum(revenue)', 'count(DISTINCT order_id)')} AS average_order_value
FROM fact""")

REVENUE_BY_MONTH_SQL = with_star(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year_number, CAST(month(order_date) AS INTEGER) AS month_number,
       monthname(min(order_date)) AS month_name, {money_sql('sum(revenue)')} AS revenue,
       {money_sql('sum(profit)')} AS profit, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact GROUP BY 1, 2 ORDER BY 1, 2""")

REVENUE_BY_YEAR_SQL = with_star(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year_number, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {money_sql('sum(revenue)')} AS revenue,
       {money_sql('sum(profit)')} AS profit,
       {ratio2_sql('sum(profit)', 'sum(revenue)', '100')} AS profit_margin_percent
FROM fact GROUP BY 1 ORDER BY 1""")

REVENUE_BY_STATUS_SQL = with_star(f"""
SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       {money_sql('sum(revenue)')} AS revenue, {money_sql('sum(profit)')} AS profit
FROM fact GROUP BY order_status""")

REVENUE_BY_COUNTRY_SQL = with_star(f"""
SELECT c.country, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
       {money_sql('sum(f.revenue)')} AS revenue, {money_sql('sum(f.profit)')} AS profit
FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.country""")

REVENUE_BY_EMPLOYEE_SQL = with_star(f"""
SELECT e.employee_id, e.first_name, e.last_name, e.department,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       {money_sql('sum(f.revenue)')} AS revenue, {money_sql('sum(f.profit)')} AS profit
FROM fact f JOIN employees e ON f.employee_id = e.employee_id
GROUP BY e.employee_id, e.first_name, e.last_name, e.department""")

ANNUAL_GROWTH_SQL = with_star(f"""
SELECT year_number, orders, {money_sql('r')} AS revenue, {money_sql('p')} AS profit,
       {ratio2_sql('r', 'orders')} AS average_order_value,
       CASE WHEN lag(year_number) OVER (ORDER BY year_number) = year_number - 1
            THEN {ratio2_sql('r - lag(r) OVER (ORDER BY year_number)', 'lag(r) OVER (ORDER BY year_number)', '100')}
       END AS revenue_growth_percent
FROM y ORDER BY year_number""", ctes="""
y AS (SELECT CAST(year(order_date) AS INTEGER) AS year_number,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(revenue) AS r, sum(profit) AS p
      FROM fact GROUP BY 1)""")

REVENUE_CAGR_SQL = with_star("""
SELECT first_year, last_year, CAST(round(fr, 2) AS DOUBLE) AS first_revenue,
       CAST(round(lr, 2) AS DOUBLE) AS last_revenue,
       CASE WHEN last_year > first_year AND fr > 0
            THEN CAST(round(CAST((pow(CAST(lr AS DOUBLE) / CAST(fr AS DOUBLE), 1.0 / (last_year - first_year)) - 1) * 100
                      AS DECIMAL(28,8)), 2) AS DOUBLE) END AS cagr_percent
FROM (SELECT CAST(min(year_number) AS INTEGER) AS first_year, CAST(max(year_number) AS INTEGER) AS last_year,
             arg_min(r, year_number) AS fr, arg_max(r, year_number) AS lr FROM y)""", ctes="""
y AS (SELECT year(order_date) AS year_number, sum(revenue) AS r FROM fact GROUP BY 1)""")

STATUS_MIX_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, lower(trim(status)) AS status FROM store_orders)
SELECT status, CAST(count(*) AS BIGINT) AS orders,
       {ratio2_sql('count(*)', 'sum(count(*)) OVER ()', '100')} AS share_percent
FROM o GROUP BY status"""

NET_REVENUE_SQL = with_star(f"""
SELECT {money_sql('gr')} AS gross_revenue, {money_sql('nr')} AS net_revenue,
       {money_sql('coalesce(gr, 0) - coalesce(nr, 0)')} AS revenue_leak,
       {money_sql('gp')} AS gross_profit, {money_sql('np')} AS net_profit,
       {ratio2_sql('coalesce(gr, 0) - coalesce(nr, 0)', 'gr', '100')} AS leak_percent
FROM (SELECT sum(revenue) AS gr,
             sum(revenue) FILTER (WHERE coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'returned'), true)) AS nr,
             sum(profit) AS gp,
             sum(profit) FILTER (WHERE coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'returned'), true)) AS np
      FROM fact)""")

KPI_CUBE_SQL = with_star(f"""
SELECT CAST(grouping(year_number, month_number, category_id, country) AS INTEGER) AS grouping_id,
       year_number, month_number, category_id, country,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {money_sql('sum(revenue)')} AS revenue, {money_sql('sum(profit)')} AS profit
FROM b GROUP BY CUBE (year_number, month_number, category_id, country)""", ctes="""
b AS (SELECT CAST(year(f.order_date) AS INTEGER) AS year_number, CAST(month(f.order_date) AS INTEGER) AS month_number,
             p.category_id, c.country, f.order_id, f.quantity, f.revenue, f.profit
      FROM fact f JOIN dim_product p ON f.product_id = p.product_id
      JOIN dim_customer c ON f.customer_id = c.customer_id)""")

RAW_VS_WAREHOUSE_SQL = with_star("""
SELECT CAST(coalesce(r.y, f.y) AS INTEGER) AS year_number,
       CAST(round(coalesce(r.raw, 0), 2) AS DOUBLE) AS raw_revenue,
       CAST(round(coalesce(f.fct, 0), 2) AS DOUBLE) AS fact_revenue,
       CAST(round(coalesce(r.raw, 0) - coalesce(f.fct, 0), 2) AS DOUBLE) AS difference
FROM (SELECT year(o.order_date) AS y, sum(d.revenue) AS raw FROM od d JOIN so o ON d.order_id = o.order_id
      WHERE o.order_date IS NOT NULL GROUP BY 1) r
FULL OUTER JOIN (SELECT year(order_date) AS y, sum(revenue) AS fct FROM fact GROUP BY 1) f ON r.y = f.y""")

PEAK_SHARE_SQL = with_star("""
SELECT sum(revenue) FILTER (WHERE month_number IN (11, 12)) / nullif(sum(revenue), 0) * 100 AS nov_dec_share_percent,
       (SELECT max(m) / nullif(min(m), 0) FROM (SELECT avg(revenue) AS m FROM daily GROUP BY month_number))
           AS best_worst_month_ratio,
       (avg(revenue) FILTER (WHERE quarter_number = 4) / nullif(avg(revenue) FILTER (WHERE quarter_number = 1), 0) - 1) * 100
           AS q4_vs_q1_percent,
       (avg(revenue) FILTER (WHERE isodow(full_date) >= 6) / nullif(avg(revenue) FILTER (WHERE isodow(full_date) < 6), 0) - 1) * 100
           AS weekend_vs_weekday_percent
FROM daily""")
