"""Per-day statistical anomaly signals and model feature tables of daily series.

Whole-series statistics (mean, std, quartiles) are windows over the series
partition, so many series are handled in one pass; rolling ones are row frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.functions import windows as W
from shopgrid.functions.measures import safe_div

MEASURES = ["revenue", "profit", "orders"]


def _signal(cond: Column) -> Column:
    """A signal is false when its input is missing."""
    return F.coalesce(cond, F.lit(False))


def global_zscore(col: str, keys: Sequence[str]) -> Column:
    x = F.col(col).cast("double")
    whole = W.whole_series(keys)
    mean = F.avg(x).over(whole)
    std = F.stddev_samp(x).over(whole)
    return F.when(std == 0, F.lit(0.0)).otherwise(F.try_divide(x - mean, std))


def iqr_signal(col: str, keys: Sequence[str]) -> Column:
    x = F.col(col).cast("double")
    whole = W.whole_series(keys)
    q1 = F.percentile(x, 0.25).over(whole)
    q3 = F.percentile(x, 0.75).over(whole)
    iqr = q3 - q1
    return _signal((x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr))


def rolling_zscore(col: str, keys: Sequence[str], n: int = 30, min_count: int = 15) -> Column:
    x = F.col(col).cast("double")
    mean = W.rolling_mean(x, n, keys, min_count)
    std = W.rolling_std(x, n, keys, min_count)
    return F.try_divide(x - mean, F.nullif(std, F.lit(0.0)))


def anomaly_signals(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    cols = [*keys, "full_date"]
    for m in MEASURES:
        z = global_zscore(m, keys)
        rz = rolling_zscore(m, keys)
        yoy = W.pct_change(m, 365, keys)
        cols += [z.alias(f"{m}_global_zscore"), _signal(F.abs(z) >= 3).alias(f"{m}_global_signal"),
                 iqr_signal(m, keys).alias(f"{m}_iqr_signal"),
                 rz.alias(f"{m}_rolling_zscore"), _signal(F.abs(rz) >= 3).alias(f"{m}_rolling_signal"),
                 yoy.alias(f"{m}_yoy_deviation"), _signal(F.abs(yoy) >= 30).alias(f"{m}_yoy_signal")]
    med = W.rolling_median(F.col("revenue").cast("double"), 30, keys, 15)
    cols.append(((safe_div(F.col("revenue"), med) - 1) * 100).alias("revenue_median_deviation"))
    return daily.select(*cols)


def signal_counts(signals: DataFrame) -> DataFrame:
    names = {"global_zscore": "global_signal", "iqr": "iqr_signal", "yoy": "yoy_signal"}
    parts = [signals.agg(F.count_if(F.col(f"{m}_{col}")).cast("bigint").alias("days"))
             .select(F.lit(m).alias("metric"), F.lit(sig).alias("signal"), "days")
             for m in MEASURES for sig, col in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- isolation forest features

IFOREST_FEATURES = ["orders", "units_sold", "revenue", "profit", "profit_margin_percent",
                    "revenue_change", "orders_change", "units_change", "profit_change",
                    "revenue_7d_avg", "revenue_7d_std", "orders_7d_avg", "profit_7d_avg",
                    "revenue_vs_7d_avg", "orders_vs_7d_avg"]


def iforest_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fifteen per-day features; days with any feature missing are left out."""
    def change(c):
        return W.pct_change(c, 1, keys, scale=1.0)

    r7 = W.rolling_mean("revenue", 7, keys)
    o7 = W.rolling_mean("orders", 7, keys)
    feats = daily.select(
        *keys, "full_date", "orders", "units_sold", "revenue", "profit", "profit_margin_percent",
        change("revenue").alias("revenue_change"), change("orders").alias("orders_change"),
        change("units_sold").alias("units_change"), change("profit").alias("profit_change"),
        r7.alias("revenue_7d_avg"), W.rolling_std("revenue", 7, keys).alias("revenue_7d_std"),
        o7.alias("orders_7d_avg"), W.rolling_mean("profit", 7, keys).alias("profit_7d_avg"),
        safe_div(F.col("revenue"), r7).alias("revenue_vs_7d_avg"),
        safe_div(F.col("orders"), o7).alias("orders_vs_7d_avg"))
    return feats.na.drop(subset=IFOREST_FEATURES)


# ---------------------------------------------------------------- forecasting features

LAGS = [1, 7, 14, 30, 365]
PREV_MEANS = [7, 14, 30, 90]
FORECAST_FEATURES = (["time_index", "day_of_week", "day", "month", "quarter", "year", "day_of_year",
                      "sin_doy", "cos_doy"] + [f"lag_{k}" for k in LAGS]
                     + [f"mean_prev_{n}" for n in PREV_MEANS])


def calendar_features(d: Column) -> list[Column]:
    doy = F.dayofyear(d)
    angle = F.lit(2.0 * 3.141592653589793) * doy / F.lit(365.25)
    return [F.weekday(d).alias("day_of_week"), F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
            F.quarter(d).alias("quarter"), F.year(d).alias("year"), doy.alias("day_of_year"),
            F.sin(angle).alias("sin_doy"), F.cos(angle).alias("cos_doy")]


def forecast_features(daily: DataFrame, keys: Sequence[str] = (), test_days: int = 30) -> DataFrame:
    """Calendar, yearly wave, lags and trailing means; the last test_days usable rows are the hold-out."""
    rev = F.col("revenue").cast("double")
    feats = daily.select(
        *keys, "full_date", rev.alias("revenue"), W.row_position(keys).alias("time_index"),
        *calendar_features(F.col("full_date")),
        *[F.lag(rev, k).over(W.series_window(keys)).alias(f"lag_{k}") for k in LAGS],
        *[W.rolling_mean(rev, n, keys, end=-1).alias(f"mean_prev_{n}") for n in PREV_MEANS])
    usable = feats.na.drop(subset=FORECAST_FEATURES)
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("full_date").desc()))
    return usable.withColumn("is_test", back <= test_days)


def forecast_errors(df: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()) -> DataFrame:
    """MAE, RMSE and MAE as % of the mean actual."""
    err = F.col(actual) - F.col(predicted)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("test_days"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (safe_div(F.avg(F.abs(err)), F.avg(actual)) * 100).alias("mae_percent"))


def seasonal_naive(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Error on the hold-out when each day is predicted by the value 365 rows earlier."""
    return forecast_errors(features.filter("is_test"), "revenue", "lag_365", keys)


# ---------------------------------------------------------------- SQL statements over the daily mart

def _signal_sql(m: str) -> str:
    x = f"CAST({m} AS DOUBLE)"
    w30 = "OVER (ORDER BY full_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
    gz = (f"CASE WHEN stddev_samp({x}) OVER () = 0 THEN 0.0 "
          f"ELSE ({x} - avg({x}) OVER ()) / stddev_samp({x}) OVER () END")
    q1 = f"quantile_cont({x}, 0.25) OVER ()"
    q3 = f"quantile_cont({x}, 0.75) OVER ()"
    rz = (f"CASE WHEN count({x}) {w30} >= 15 THEN ({x} - avg({x}) {w30}) / nullif(stddev_samp({x}) {w30}, 0) END")
    yoy = f"({x} / nullif(CAST(lag({m}, 365) OVER (ORDER BY full_date) AS DOUBLE), 0) - 1) * 100"
    return (f"{gz} AS {m}_global_zscore, coalesce(abs({gz}) >= 3, false) AS {m}_global_signal, "
            f"coalesce({x} < {q1} - 1.5 * ({q3} - {q1}) OR {x} > {q3} + 1.5 * ({q3} - {q1}), false) AS {m}_iqr_signal, "
            f"{rz} AS {m}_rolling_zscore, coalesce(abs({rz}) >= 3, false) AS {m}_rolling_signal, "
            f"{yoy} AS {m}_yoy_deviation, coalesce(abs({yoy}) >= 30, false) AS {m}_yoy_signal")


_W30 = "OVER (ORDER BY full_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
ANOMALY_SIGNALS_BODY = (
    "SELECT full_date, " + ", ".join(_signal_sql(m) for m in MEASURES)
    + f", (revenue / nullif(CASE WHEN count(revenue) {_W30} >= 15 THEN quantile_cont(revenue, 0.5) {_W30} END, 0)"
      " - 1) * 100 AS revenue_median_deviation FROM daily")

SIGNAL_COUNTS_BODY = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, '{s}' AS signal, CAST(count(*) FILTER (WHERE {m}_{c}) AS BIGINT) AS days FROM sig"
    for m in MEASURES for s, c in [("global_zscore", "global_signal"), ("iqr", "iqr_signal"), ("yoy", "yoy_signal")])


def _prev_sql(c: str) -> str:
    return f"(CAST({c} AS DOUBLE) / nullif(CAST(lag({c}) OVER (ORDER BY full_date) AS DOUBLE), 0) - 1)"


_W7 = "OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"


def _m7(c: str, f: str = "avg") -> str:
    return f"CASE WHEN count({c}) {_W7} >= 7 THEN {f}(CAST({c} AS DOUBLE)) {_W7} END"


IFOREST_FEATURES_BODY = f"""
SELECT * FROM (
  SELECT full_date, orders, units_sold, revenue, profit, profit_margin_percent,
         {_prev_sql('revenue')} AS revenue_change, {_prev_sql('orders')} AS orders_change,
         {_prev_sql('units_sold')} AS units_change, {_prev_sql('profit')} AS profit_change,
         {_m7('revenue')} AS revenue_7d_avg, {_m7('revenue', 'stddev_samp')} AS revenue_7d_std,
         {_m7('orders')} AS orders_7d_avg, {_m7('profit')} AS profit_7d_avg,
         revenue / nullif({_m7('revenue')}, 0) AS revenue_vs_7d_avg,
         orders / nullif({_m7('orders')}, 0) AS orders_vs_7d_avg
  FROM daily)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in IFOREST_FEATURES)}"""


def _prev_mean_sql(n: int) -> str:
    w = f"OVER (ORDER BY full_date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(revenue) {w} >= {n} THEN avg(revenue) {w} END AS mean_prev_{n}"


FORECAST_FEATURES_BODY = f"""
SELECT *, row_number() OVER (ORDER BY full_date DESC) <= 30 AS is_test FROM (
  SELECT full_date, revenue, CAST(row_number() OVER (ORDER BY full_date) - 1 AS INTEGER) AS time_index,
         CAST(isodow(full_date) - 1 AS INTEGER) AS day_of_week, CAST(day(full_date) AS INTEGER) AS day,
         CAST(month(full_date) AS INTEGER) AS month, CAST(quarter(full_date) AS INTEGER) AS quarter,
         CAST(year(full_date) AS INTEGER) AS year, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
         sin(2 * pi() * dayofyear(full_date) / 365.25) AS sin_doy, cos(2 * pi() * dayofyear(full_date) / 365.25) AS cos_doy,
         {', '.join(f'lag(revenue, {k}) OVER (ORDER BY full_date) AS lag_{k}' for k in LAGS)},
         {', '.join(_prev_mean_sql(n) for n in PREV_MEANS)}
  FROM daily)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FORECAST_FEATURES)}"""

SEASONAL_NAIVE_BODY = f"""
SELECT CAST(count(*) AS BIGINT) AS test_days, avg(abs(revenue - lag_365)) AS mae,
       sqrt(avg((revenue - lag_365) * (revenue - lag_365))) AS rmse,
       avg(abs(revenue - lag_365)) / nullif(avg(revenue), 0) * 100 AS mae_percent
FROM ({FORECAST_FEATURES_BODY}) WHERE is_test"""


def _full(body: str, ctes: str = "") -> str:
    from shopgrid.plans.star_sql import with_star
    return with_star(body, ctes)


ANOMALY_SIGNALS_SQL = _full(ANOMALY_SIGNALS_BODY)
SIGNAL_COUNTS_SQL = _full(SIGNAL_COUNTS_BODY, ctes=f"sig AS ({ANOMALY_SIGNALS_BODY})")
IFOREST_FEATURES_SQL = _full(IFOREST_FEATURES_BODY)
FORECAST_FEATURES_SQL = _full(FORECAST_FEATURES_BODY)
SEASONAL_NAIVE_SQL = _full(SEASONAL_NAIVE_BODY)
