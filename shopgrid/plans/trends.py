"""Trends and seasonal profiles of daily series.

Input is a daily series table: (series keys..., full_date, orders, units_sold,
revenue, profit, ...), one row per series and day with sales, like the daily
mart. Windows count rows, not calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.functions import windows as W
from shopgrid.functions.measures import money_out, safe_div


def rolling_mean_30_partial(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """30-row mean of revenue and profit, defined from the first value on."""
    return daily.select(*keys, "full_date", "revenue", "profit",
                        W.rolling_mean("revenue", 30, keys, min_count=1).alias("revenue_ma30"),
                        W.rolling_mean("profit", 30, keys, min_count=1).alias("profit_ma30"))


def describe(df: DataFrame, columns: Sequence[str], label: str, keys: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear) and max per column."""
    parts = []
    for c in columns:
        x = F.col(c).cast("double")
        parts.append(df.groupBy(*keys).agg(
            F.lit(c).alias(label), F.count(x).cast("bigint").alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.percentile(x, 0.25).alias("q25"), F.percentile(x, 0.5).alias("q50"),
            F.percentile(x, 0.75).alias("q75"), F.max(x).alias("max")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_measures(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return describe(daily, ["revenue", "profit"], "measure", keys)


def _top_days(daily: DataFrame, by: str, n: int) -> DataFrame:
    order = [F.col(by).desc_nulls_last(), F.col("full_date")]
    top = daily.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "full_date", "revenue", "profit", "orders")


def top_revenue_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return _top_days(daily, "revenue", n)


def top_profit_days(daily: DataFrame, n: int = 10) -> DataFrame:
    return _top_days(daily, "profit", n)


def daily_trend_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ratios, full-window moving averages, volatility, growth, running totals, index."""
    base = daily.select(*keys, "full_date", "revenue", "profit", "orders",
                        safe_div("revenue", "orders").alias("aov"),
                        (safe_div("profit", "revenue") * 100).alias("profit_margin"))
    first_rev = F.first("revenue").over(W.frame(keys, Window.unboundedPreceding, Window.unboundedFollowing))
    return base.select(
        *keys, "full_date", "aov", "profit_margin",
        W.rolling_mean("revenue", 7, keys).alias("revenue_ma7"),
        W.rolling_mean("revenue", 30, keys).alias("revenue_ma30"),
        W.rolling_mean("revenue", 90, keys).alias("revenue_ma90"),
        W.rolling_mean("profit", 30, keys).alias("profit_ma30"),
        W.rolling_mean("orders", 30, keys).alias("orders_ma30"),
        W.rolling_mean("profit_margin", 30, keys).alias("margin_ma30"),
        W.rolling_mean("aov", 30, keys).alias("aov_ma30"),
        W.rolling_std("revenue", 30, keys).alias("revenue_volatility_30"),
        W.pct_change("revenue", 30, keys).alias("revenue_mom"),
        W.pct_change("revenue", 365, keys).alias("revenue_yoy"),
        W.pct_change("profit", 365, keys).alias("profit_yoy"),
        W.pct_change("orders", 365, keys).alias("orders_yoy"),
        W.running_sum("revenue", keys).cast("double").alias("cumulative_revenue"),
        W.running_sum("profit", keys).cast("double").alias("cumulative_profit"),
        (safe_div(F.col("revenue"), first_rev) * 100).alias("revenue_index"),
    )


def linear_trend(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """OLS of revenue on 0-based row position (NULL revenue rows skipped)."""
    pos = daily.select(*keys, W.row_position(keys).cast("double").alias("x"),
                       F.col("revenue").cast("double").alias("y"))
    fit = pos.groupBy(*keys).agg(F.regr_slope("y", "x").alias("slope"),
                                 F.regr_intercept("y", "x").alias("intercept"),
                                 F.regr_r2("y", "x").alias("r_squared"))
    direction = (F.when(F.col("slope") > 0, "Increasing").when(F.col("slope") < 0, "Decreasing")
                 .otherwise("Stable"))
    return fit.select(*keys, "slope", "intercept", "r_squared", direction.alias("direction"))


def monthly_performance(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    m = daily.groupBy(*keys, F.trunc("full_date", "month").alias("month_start")).agg(
        F.sum(F.col("revenue").cast("decimal(20,2)")).alias("r"),
        F.sum(F.col("profit").cast("decimal(20,2)")).alias("p"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units_sold").cast("bigint").alias("units_sold"))
    w = Window.partitionBy(*keys).orderBy("month_start")
    prev = F.lag("r").over(w)
    return m.select(*keys, "month_start", money_out("r").alias("revenue"), money_out("p").alias("profit"),
                    "orders", "units_sold", safe_div("r", "orders").alias("aov"),
                    (safe_div("p", "r") * 100).alias("profit_margin"),
                    ((safe_div(F.col("r"), prev) - 1) * 100).alias("revenue_growth"))


def _rank_months(monthly: DataFrame, ascending: bool, n: int) -> DataFrame:
    rev = F.col("revenue").asc_nulls_last() if ascending else F.col("revenue").desc_nulls_last()
    order = [rev, F.col("month_start")]
    top = monthly.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "month_start", "revenue", "profit", "orders")


def top_months(monthly: DataFrame, n: int = 10) -> DataFrame:
    return _rank_months(monthly, False, n)


def bottom_months(monthly: DataFrame, n: int = 10) -> DataFrame:
    return _rank_months(monthly, True, n)


def key_metrics(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    aov = safe_div("revenue", "orders")
    margin = safe_div("profit", "revenue") * 100
    return daily.groupBy(*keys).agg(
        F.avg("revenue").alias("avg_daily_revenue"), F.avg("profit").alias("avg_daily_profit"),
        F.avg(aov).alias("avg_aov"), F.avg(margin).alias("avg_profit_margin"),
        F.max("revenue").alias("max_revenue"), F.min("revenue").alias("min_revenue"),
        safe_div(F.stddev_samp("revenue"), F.avg("revenue")).alias("revenue_cv"))


def category_daily_totals(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per (category, day with lines of that category): distinct orders and revenue."""
    prod = dim_product.select("product_id", "category_id")
    return (fact.join(prod, "product_id")
            .groupBy("category_id", F.col("order_date").alias("full_date"))
            .agg(F.countDistinct("order_id").cast("bigint").alias("orders"),
                 money_out(F.sum("revenue")).alias("revenue")))


def category_daily_trends(series: DataFrame) -> DataFrame:
    keys = ["category_id"]
    return series.select(
        "category_id", "full_date", "orders", "revenue",
        W.rolling_mean("revenue", 7, keys).alias("revenue_ma7"),
        W.rolling_mean("revenue", 30, keys).alias("revenue_ma30"),
        W.pct_change("revenue", 30, keys).alias("revenue_mom"),
        W.running_sum("revenue", keys).alias("cumulative_revenue"))


# ---------------------------------------------------------------- seasonal profiles

def season_profile(daily: DataFrame, by: str, keys: Sequence[str] = ()) -> DataFrame:
    """Mean, total and median daily revenue per calendar month, weekday or quarter."""
    d = F.col("full_date")
    if by == "month":
        num, extra = F.month(d).alias("month_number"), [F.date_format(d, "MMMM").alias("month_name")]
        num_name = "month_number"
    elif by == "weekday":
        num, extra = (F.weekday(d) + 1).alias("day_of_week_number"), [F.date_format(d, "EEEE").alias("day_of_week_name")]
        num_name = "day_of_week_number"
    else:
        num, extra = F.quarter(d).alias("quarter_number"), []
        num_name = "quarter_number"
    tagged = daily.select(*keys, num, *extra, "revenue")
    extra_names = [e for e in tagged.columns if e not in (*keys, num_name, "revenue")]
    g = tagged.groupBy(*keys, num_name, *extra_names).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("revenue").alias("mean_revenue"),
        F.sum(F.col("revenue").cast("decimal(20,2)")).cast("double").alias("total_revenue"),
        F.percentile("revenue", 0.5).alias("median_revenue"))
    whole = Window.partitionBy(*keys)
    best = F.min_by(F.col(num_name), F.struct(-F.col("mean_revenue"), F.col(num_name))).over(whole)
    worst = F.min_by(F.col(num_name), F.struct(F.col("mean_revenue"), F.col(num_name))).over(whole)
    return g.select(*keys, num_name, *extra_names, "days", "mean_revenue", "total_revenue", "median_revenue",
                    (F.col(num_name) == best).alias("is_best"),
                    (F.col(num_name) == worst).alias("is_worst")).orderBy(*keys, num_name)


def daily_gap_fill(daily: DataFrame, keys: Sequence[str] = (),
                   columns: Sequence[str] = ("revenue", "profit", "orders")) -> DataFrame:
    """Every calendar day between a series' first and last day, gaps interpolated in time."""
    span = daily.groupBy(*keys).agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    days = span.select(*keys, F.explode(F.sequence("lo", "hi")).alias("full_date"))
    vals = daily.select(*keys, "full_date", *[F.col(c).cast("double").alias(c) for c in columns],
                        F.lit(True).alias("_present"))
    j = days.join(vals, [*keys, "full_date"], "left")
    before = W.frame(keys, Window.unboundedPreceding, 0)
    after = W.frame(keys, 0, Window.unboundedFollowing)
    day_num = F.datediff("full_date", F.lit("1970-01-01").cast("date"))
    out = [*keys, "full_date", F.col("_present").isNull().alias("filled")]
    for c in columns:
        known_day = F.when(F.col(c).isNotNull(), day_num)
        p_val = F.last(F.col(c), ignorenulls=True).over(before)
        p_day = F.last(known_day, ignorenulls=True).over(before)
        n_val = F.first(F.col(c), ignorenulls=True).over(after)
        n_day = F.first(known_day, ignorenulls=True).over(after)
        frac = F.try_divide((day_num - p_day).cast("double"), F.nullif((n_day - p_day).cast("double"), F.lit(0.0)))
        interp = p_val + (n_val - p_val) * frac
        out.append(F.coalesce(F.col(c), interp).alias(c))
    return j.select(*out)


# ---------------------------------------------------------------- SQL statements over the daily mart
# Each runs after the star CTEs of `star_sql`; `daily` is the daily mart.

def _w(n: int, end: int = 0) -> str:
    lo = n - 1 - end
    hi = "CURRENT ROW" if end == 0 else f"{-end} PRECEDING"
    return f"OVER (ORDER BY full_date ROWS BETWEEN {lo} PRECEDING AND {hi})"


def _full_mean_sql(col: str, n: int, end: int = 0) -> str:
    return f"CASE WHEN count({col}) {_w(n, end)} >= {n} THEN avg({col}) {_w(n, end)} END"


def _pct_sql(col: str, k: int) -> str:
    return (f"(CAST({col} AS DOUBLE) / nullif(CAST(lag({col}, {k}) OVER (ORDER BY full_date) AS DOUBLE), 0) - 1)"
            " * 100")


ROLLING_MEAN_30_PARTIAL_BODY = f"""
SELECT full_date, revenue, profit, avg(revenue) {_w(30)} AS revenue_ma30, avg(profit) {_w(30)} AS profit_ma30
FROM daily"""

DESCRIBE_MEASURES_BODY = " UNION ALL ".join(
    f"SELECT '{c}' AS measure, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM daily" for c in ["revenue", "profit"])

TOP_REVENUE_DAYS_BODY = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, full_date) AS INTEGER) AS rank,
       full_date, revenue, profit, orders FROM daily ORDER BY revenue DESC NULLS LAST, full_date LIMIT 10"""

TOP_PROFIT_DAYS_BODY = """
SELECT CAST(row_number() OVER (ORDER BY profit DESC NULLS LAST, full_date) AS INTEGER) AS rank,
       full_date, revenue, profit, orders FROM daily ORDER BY profit DESC NULLS LAST, full_date LIMIT 10"""

DAILY_TREND_FEATURES_BODY = f"""
SELECT full_date, aov, profit_margin,
       {_full_mean_sql('revenue', 7)} AS revenue_ma7, {_full_mean_sql('revenue', 30)} AS revenue_ma30,
       {_full_mean_sql('revenue', 90)} AS revenue_ma90, {_full_mean_sql('profit', 30)} AS profit_ma30,
       {_full_mean_sql('orders', 30)} AS orders_ma30, {_full_mean_sql('profit_margin', 30)} AS margin_ma30,
       {_full_mean_sql('aov', 30)} AS aov_ma30,
       CASE WHEN count(revenue) {_w(30)} >= 30 THEN stddev_samp(revenue) {_w(30)} END AS revenue_volatility_30,
       {_pct_sql('revenue', 30)} AS revenue_mom, {_pct_sql('revenue', 365)} AS revenue_yoy,
       {_pct_sql('profit', 365)} AS profit_yoy, {_pct_sql('orders', 365)} AS orders_yoy,
       CAST(sum(revenue) OVER (ORDER BY full_date ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_revenue,
       CAST(sum(profit) OVER (ORDER BY full_date ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_profit,
       revenue / nullif(first_value(revenue) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND UNBOUNDED FOLLOWING), 0) * 100 AS revenue_index
FROM (SELECT *, CAST(revenue AS DOUBLE) / nullif(orders, 0) AS aov,
             profit / nullif(revenue, 0) * 100 AS profit_margin FROM daily)"""

LINEAR_TREND_BODY = """
SELECT slope, intercept, r_squared,
       CASE WHEN slope > 0 THEN 'Increasing' WHEN slope < 0 THEN 'Decreasing' ELSE 'Stable' END AS direction
FROM (SELECT regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept, regr_r2(revenue, x) AS r_squared
      FROM (SELECT revenue, CAST(row_number() OVER (ORDER BY full_date) - 1 AS DOUBLE) AS x FROM daily))"""

MONTHLY_BODY = """
SELECT month_start, CAST(round(r, 2) AS DOUBLE) AS revenue, CAST(round(p, 2) AS DOUBLE) AS profit,
       orders, units_sold, CAST(r AS DOUBLE) / nullif(orders, 0) AS aov,
       CAST(p AS DOUBLE) / nullif(CAST(r AS DOUBLE), 0) * 100 AS profit_margin,
       (CAST(r AS DOUBLE) / nullif(CAST(lag(r) OVER (ORDER BY month_start) AS DOUBLE), 0) - 1) * 100 AS revenue_growth
FROM (SELECT CAST(date_trunc('month', full_date) AS DATE) AS month_start,
             sum(CAST(revenue AS DECIMAL(20,2))) AS r, sum(CAST(profit AS DECIMAL(20,2))) AS p,
             CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(units_sold) AS BIGINT) AS units_sold
      FROM daily GROUP BY 1)"""

TOP_MONTHS_BODY = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, month_start) AS INTEGER) AS rank,
       month_start, revenue, profit, orders FROM ({MONTHLY_BODY}) ORDER BY revenue DESC NULLS LAST, month_start
LIMIT 10"""

BOTTOM_MONTHS_BODY = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue ASC NULLS LAST, month_start) AS INTEGER) AS rank,
       month_start, revenue, profit, orders FROM ({MONTHLY_BODY}) ORDER BY revenue ASC NULLS LAST, month_start
LIMIT 10"""

KEY_METRICS_BODY = """
SELECT avg(revenue) AS avg_daily_revenue, avg(profit) AS avg_daily_profit,
       avg(CAST(revenue AS DOUBLE) / nullif(orders, 0)) AS avg_aov,
       avg(profit / nullif(revenue, 0) * 100) AS avg_profit_margin,
       max(revenue) AS max_revenue, min(revenue) AS min_revenue,
       stddev_samp(revenue) / nullif(avg(revenue), 0) AS revenue_cv FROM daily"""

CATEGORY_DAILY_TRENDS_BODY = """
SELECT category_id, full_date, orders, revenue,
       CASE WHEN count(revenue) OVER w7 >= 7 THEN avg(revenue) OVER w7 END AS revenue_ma7,
       CASE WHEN count(revenue) OVER w30 >= 30 THEN avg(revenue) OVER w30 END AS revenue_ma30,
       (revenue / nullif(lag(revenue, 30) OVER w, 0) - 1) * 100 AS revenue_mom,
       sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
FROM (SELECT p.category_id, f.order_date AS full_date, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
             CAST(round(sum(f.revenue), 2) AS DOUBLE) AS revenue
      FROM fact f JOIN dim_product p USING (product_id) GROUP BY 1, 2)
WINDOW w AS (PARTITION BY category_id ORDER BY full_date),
       w7 AS (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""


def _season_sql(num_expr: str, num: str, name_expr: str | None, name: str | None) -> str:
    name_sel = f", {name_expr} AS {name}" if name_expr else ""
    name_out = f", {name}" if name else ""
    return f"""
SELECT {num}{name_out}, days, mean_revenue, total_revenue, median_revenue,
       {num} = arg_min({num}, (-mean_revenue, {num})) OVER () AS is_best,
       {num} = arg_min({num}, (mean_revenue, {num})) OVER () AS is_worst
FROM (SELECT CAST({num_expr} AS INTEGER) AS {num}{name_sel}, CAST(count(*) AS BIGINT) AS days,
             avg(revenue) AS mean_revenue, CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
             quantile_cont(revenue, 0.5) AS median_revenue
      FROM daily GROUP BY ALL) ORDER BY {num}"""


SEASON_MONTH_BODY = _season_sql("month(full_date)", "month_number", "monthname(full_date)", "month_name")
SEASON_WEEKDAY_BODY = _season_sql("isodow(full_date)", "day_of_week_number", "dayname(full_date)",
                                  "day_of_week_name")
SEASON_QUARTER_BODY = _season_sql("quarter(full_date)", "quarter_number", None, None)


def _interp_sql(c: str) -> str:
    prev_v = f"last_value({c} IGNORE NULLS) OVER (ORDER BY full_date ROWS UNBOUNDED PRECEDING)"
    prev_d = f"last_value(CASE WHEN {c} IS NOT NULL THEN full_date END IGNORE NULLS) OVER (ORDER BY full_date ROWS UNBOUNDED PRECEDING)"
    next_v = f"first_value({c} IGNORE NULLS) OVER (ORDER BY full_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    next_d = (f"first_value(CASE WHEN {c} IS NOT NULL THEN full_date END IGNORE NULLS) "
              "OVER (ORDER BY full_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    return (f"coalesce({c}, {prev_v} + ({next_v} - {prev_v}) * CAST(full_date - {prev_d} AS DOUBLE) "
            f"/ nullif(CAST({next_d} - {prev_d} AS DOUBLE), 0)) AS {c}")


DAILY_GAP_FILL_BODY = f"""
SELECT full_date, filled, {_interp_sql('revenue')}, {_interp_sql('profit')}, {_interp_sql('orders')}
FROM (SELECT CAST(g.d AS DATE) AS full_date, d.full_date IS NULL AS filled, d.revenue, d.profit,
             CAST(d.orders AS DOUBLE) AS orders
      FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS d FROM daily) g
      LEFT JOIN daily d ON d.full_date = CAST(g.d AS DATE))"""


def _full(body: str) -> str:
    from shopgrid.plans.star_sql import with_star
    return with_star(body)


ROLLING_MEAN_30_PARTIAL_SQL = _full(ROLLING_MEAN_30_PARTIAL_BODY)
DESCRIBE_MEASURES_SQL = _full(DESCRIBE_MEASURES_BODY)
TOP_REVENUE_DAYS_SQL = _full(TOP_REVENUE_DAYS_BODY)
TOP_PROFIT_DAYS_SQL = _full(TOP_PROFIT_DAYS_BODY)
DAILY_TREND_FEATURES_SQL = _full(DAILY_TREND_FEATURES_BODY)
LINEAR_TREND_SQL = _full(LINEAR_TREND_BODY)
MONTHLY_PERFORMANCE_SQL = _full(MONTHLY_BODY)
TOP_MONTHS_SQL = _full(TOP_MONTHS_BODY)
BOTTOM_MONTHS_SQL = _full(BOTTOM_MONTHS_BODY)
KEY_METRICS_SQL = _full(KEY_METRICS_BODY)
CATEGORY_DAILY_TRENDS_SQL = _full(CATEGORY_DAILY_TRENDS_BODY)
SEASON_MONTH_SQL = _full(SEASON_MONTH_BODY)
SEASON_WEEKDAY_SQL = _full(SEASON_WEEKDAY_BODY)
SEASON_QUARTER_SQL = _full(SEASON_QUARTER_BODY)
DAILY_GAP_FILL_SQL = _full(DAILY_GAP_FILL_BODY)
