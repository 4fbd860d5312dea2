"""STL decomposition of daily series and the six-signal ensemble anomaly detector.

STL runs once per series in a grouped map (`applyInPandas`): the series is
the unit of parallelism, each group holds one series' days (a few thousand
rows), and everything before and after it stays in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgrid.functions import windows as W
from shopgrid.functions.groups import spread_groups
from shopgrid.functions.measures import safe_div
from shopgrid.operators.stl import StlParams, stl
from shopgrid.plans import signals
from shopgrid.plans.trends import daily_gap_fill, describe

def stl_decompose(filled: DataFrame, keys: Sequence[str] = (), column: str = "revenue",
                  period: int = 365) -> DataFrame:
    """(keys, full_date, observed, trend, seasonal, resid) per gap-filled series.

    Series shorter than two periods, or with values missing at their ends,
    get NULL components.
    """
    keys = list(keys)
    key_fields = [f for f in filled.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("full_date", T.DateType()), T.StructField("observed", T.DoubleType()),
        T.StructField("trend", T.DoubleType()), T.StructField("seasonal", T.DoubleType()),
        T.StructField("resid", T.DoubleType())])
    params = StlParams(period=period)

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("full_date")
        y = pdf[column].to_numpy(dtype=float)
        out = pdf[keys + ["full_date"]].copy()
        out["observed"] = y
        if len(y) >= 2 * period and not np.isnan(y).any():
            trend, season, resid = stl(y, params)
        else:
            trend = season = resid = np.full(len(y), np.nan)
        out["trend"], out["seasonal"], out["resid"] = trend, season, resid
        return out

    src = filled.select(*keys, "full_date", F.col(column).cast("double").alias(column))
    if not keys:
        src = src.withColumn("_series", F.lit(0))
        grouped = src.groupBy("_series")
        return grouped.applyInPandas(lambda p: decompose(p.drop(columns=["_series"])), schema)
    return spread_groups(src, keys).groupBy(*keys).applyInPandas(decompose, schema)


def stl_component_stats(components: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return describe(components, ["trend", "seasonal", "resid"], "component", keys)


def seasonality_strength(components: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    v = components.groupBy(*keys).agg(F.var_samp("seasonal").alias("var_seasonal"),
                                      F.var_samp("resid").alias("var_resid"))
    return v.select(*keys, "var_seasonal", "var_resid", *strength_columns(F.col("var_seasonal"), F.col("var_resid")))


def strength_columns(var_seasonal: F.Column, var_resid: F.Column) -> list[F.Column]:
    """seasonality_strength and strength_label of a series, NULL for one that does not vary."""
    ratio = safe_div(var_resid, var_seasonal + var_resid)
    strength = F.when(ratio.isNotNull(), F.greatest(F.lit(0.0), F.lit(1.0) - ratio))
    label = F.when(strength >= 0.6, "Strong").when(strength >= 0.3, "Moderate").otherwise("Weak")
    return [strength.alias("seasonality_strength"), F.when(strength.isNotNull(), label).alias("strength_label")]


def category_stl(daily: DataFrame) -> DataFrame:
    """Components and seasonality strength of every category's gap-filled daily revenue.

    ``daily`` has category_id, full_date and revenue. Categories are decomposed
    apart from each other, each in a task of its own. Series shorter than two
    years keep their rows without components.
    """
    keys = ["category_id"]
    known = daily.filter(F.col("category_id").isNotNull() & F.col("revenue").isNotNull())
    filled = daily_gap_fill(known, keys, ["revenue"])
    parts = stl_decompose(filled, keys).drop("observed")
    series = Window.partitionBy(*keys)  # a window, so that the decomposition runs once
    spread = [F.var_samp(c).over(series) for c in ("seasonal", "resid")]
    return (filled.join(parts, [*keys, "full_date"]).select("*", *strength_columns(*spread))
            .select(*keys, "full_date", "filled", "revenue", "trend", "seasonal", "resid", "seasonality_strength", "strength_label"))


def _median_of(cols) -> F.Column:
    """Median of the non-NULL values among a few columns."""
    arr = F.array_sort(F.array_compact(F.array(*cols)))
    n = F.size(arr)
    lo = F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(arr, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2)


def ensemble(daily: DataFrame, components: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Six revenue signals, their score, expected value, level and direction per day."""
    keys = list(keys)
    sig = signals.anomaly_signals(daily, keys)
    parts = components.select(*keys, "full_date", "trend", "resid")
    base = (daily.select(*keys, "full_date", "revenue", "profit", "orders")
            .join(sig, [*keys, "full_date"]).join(parts, [*keys, "full_date"], "left"))
    stl_z = signals.rolling_zscore("resid", keys)
    rev = F.col("revenue").cast("double")
    roll_med = W.rolling_median(rev, 30, keys, 15)
    year_ago = F.lag(rev, 365).over(W.series_window(keys))
    staged = base.select("*", stl_z.alias("stl_zscore"), roll_med.alias("_med"), year_ago.alias("_ly"))
    expected = _median_of([F.col("_med"), F.col("_ly"), F.col("trend")])
    staged = staged.withColumn("expected_revenue", expected)
    dev = (safe_div(rev - F.col("expected_revenue"), F.col("expected_revenue")) * 100)
    staged = staged.withColumn("expected_deviation", dev)
    flags = [F.col("revenue_global_signal"), F.col("revenue_iqr_signal"), F.col("revenue_rolling_signal"),
             F.col("revenue_yoy_signal"), F.coalesce(F.abs(F.col("stl_zscore")) >= 3, F.lit(False)),
             F.coalesce(F.abs(F.col("expected_deviation")) >= 30, F.lit(False))]
    score = flags[0].cast("int")
    for f in flags[1:]:
        score = score + f.cast("int")
    level = F.when(F.col("anomaly_score") >= 5, "Extreme Anomaly").when(
        F.col("anomaly_score") >= 3, "Anomaly").when(F.col("anomaly_score") >= 2, "Warning").otherwise("Normal")
    out = staged.withColumn("stl_signal", flags[4]).withColumn("expected_signal", flags[5]) \
        .withColumn("anomaly_score", score.cast("int"))
    return out.withColumn("anomaly_level", level).withColumn(
        "anomaly_direction", F.when(F.col("expected_deviation") > 0, "Positive").otherwise("Negative"))


REPORT_COLUMNS = ["full_date", "revenue", "profit", "orders", "expected_revenue", "expected_deviation",
                  "revenue_global_zscore", "revenue_rolling_zscore", "revenue_yoy_deviation", "stl_zscore",
                  "anomaly_score", "anomaly_level", "anomaly_direction"]


def ensemble_anomaly_report(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (scored.filter(F.col("anomaly_score") >= 2).select(*keys, *REPORT_COLUMNS)
            .orderBy(*keys, F.col("anomaly_score").desc(), F.col("expected_deviation").desc_nulls_last(),
                     "full_date"))


def anomaly_level_counts(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (scored.groupBy(*keys, "anomaly_level").agg(F.count(F.lit(1)).cast("bigint").alias("days"))
            .orderBy(*keys, F.col("days").desc()))


def top_anomalies(scored: DataFrame, n: int = 30) -> DataFrame:
    order = [F.col("anomaly_score").desc(), F.col("expected_deviation").desc_nulls_last(), F.col("full_date")]
    top = scored.filter(F.col("anomaly_score") >= 2).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *REPORT_COLUMNS)
