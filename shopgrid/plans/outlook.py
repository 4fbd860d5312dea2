"""The dashboard's daily feed: past days with their anomalies, then the forecast with its interval.

A forecast made step by step is the less certain the further it reaches. Its
interval therefore comes from backtests over the same number of steps: a model
that saw nothing of the last year and more forecasts it from several starting
days, and the ratios of actual to forecast revenue are taken by horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrid.functions.measures import money_out
from shopgrid.operators.trees import TreeEnsemble
from shopgrid.plans import forecast
from shopgrid.plans.signals import forecast_features

#: Last step of each range of horizons with an interval of its own.
HORIZONS = (30, 90, 180, 365)
#: Backtests start this many days apart.
STARTS, DAYS_APART = 4, 30
#: The interval leaves out this share of the backtests' days on each side.
TAIL = 0.05


def horizon_of(step: str) -> Column:
    """The range of horizons that a step falls into, by its last step."""
    found = F.lit(HORIZONS[-1])
    for last in reversed(HORIZONS[:-1]):
        found = F.when(F.col(step) <= last, F.lit(last)).otherwise(found)
    return found


def backtest(daily: DataFrame, horizon: int = HORIZONS[-1]) -> DataFrame:
    """(start, step, full_date, revenue, forecast_revenue) for days that the forecasting model never saw.

    A quarter of the calendar is tested at most. Empty if the days before are too few to learn from.
    """
    first, last = daily.agg(F.min("full_date"), F.max("full_date")).first()
    none = daily.sparkSession.createDataFrame([], "start date, step int, full_date date, revenue double, forecast_revenue double")
    if first is None:
        return none
    horizon = min(horizon, (last - first).days // 4)
    starts = [last - dt.timedelta(days=horizon + DAYS_APART * i) for i in range(STARTS)]
    known = forecast_features(daily.filter(F.col("full_date") <= F.lit(starts[-1])))
    if horizon < 1 or known.isEmpty():
        return none
    trees = TreeEnsemble.from_gbt(forecast.fit(known))
    histories = daily.select("full_date", "revenue", F.explode(F.array(*map(F.lit, starts))).alias("start")).filter("full_date <= start")
    made = forecast.recursive_forecast(histories, trees, horizon=horizon, apart=["start"])
    return made.join(daily.select("full_date", F.col("revenue").cast("double").alias("revenue")), "full_date").select(none.columns)


def interval_factors(tests: DataFrame, *keys: str) -> DataFrame:
    """(horizon, low, high): what to multiply a forecast by for its interval, from the backtests' ratios."""
    ratio = F.try_divide("revenue", F.nullif("forecast_revenue", F.lit(0.0)))
    return (tests.withColumn("horizon", horizon_of("step")).withColumn("ratio", F.greatest(ratio, F.lit(0.0))).groupBy("horizon", *keys)
            .agg(F.percentile("ratio", TAIL).alias("low"), F.percentile("ratio", 1 - TAIL).alias("high")))


def interval_coverage(tests: DataFrame) -> DataFrame:
    """(horizon, days, coverage_percent): how many days fall into an interval made from the other starts' backtests."""
    others = tests.select(F.col("start").alias("left_out")).distinct().join(tests, F.col("left_out") != F.col("start"))
    factors = interval_factors(others, "left_out").withColumnRenamed("left_out", "start")
    inside = F.col("revenue").between(F.col("forecast_revenue") * F.col("low"), F.col("forecast_revenue") * F.col("high"))
    return (tests.withColumn("horizon", horizon_of("step")).join(factors, ["horizon", "start"]).groupBy("horizon")
            .agg(F.count(F.lit(1)).alias("days"), (F.avg(inside.cast("double")) * 100).alias("coverage_percent")).orderBy("horizon"))


def with_interval(predicted: DataFrame, tests: DataFrame) -> DataFrame:
    """(full_date, forecast, forecast_low, forecast_high).

    Horizons beyond the backtests take the widest interval. Without any
    backtest it reaches from nothing to twice the forecast.
    """
    factors = interval_factors(tests)
    widest = factors.agg(F.coalesce(F.min("low"), F.lit(0.0)).alias("least"), F.coalesce(F.max("high"), F.lit(2.0)).alias("most"))
    joined = predicted.withColumn("horizon", horizon_of("step")).join(factors, "horizon", "left").join(F.broadcast(widest))  # one row
    return joined.select("full_date", F.col("forecast_revenue").alias("forecast"),
                         (F.col("forecast_revenue") * F.coalesce("low", "least")).alias("forecast_low"),
                         (F.col("forecast_revenue") * F.coalesce("high", "most")).alias("forecast_high"))


def actual_days(daily: DataFrame, fact: DataFrame, anomalies: DataFrame, isolated: DataFrame) -> DataFrame:
    """Past days with revenue net of cancelled and returned orders, and what both anomaly detectors say."""
    lost = F.coalesce(F.lower(F.trim("order_status")).isin("cancelled", "returned"), F.lit(False))
    net = fact.groupBy(F.col("order_date").alias("full_date")).agg(F.sum(F.when(~lost, F.col("revenue"))).alias("net"))
    return (daily.select("full_date", "revenue", "orders").join(net, "full_date", "left")
            .join(anomalies.select("full_date", "anomaly_level"), "full_date", "left")
            .join(isolated.select("full_date", F.col("is_anomaly").alias("isolation_anomaly")), "full_date", "left")
            .select("full_date", F.lit("actual").alias("kind"), "revenue", "orders", F.coalesce(money_out("net"), F.lit(0.0)).alias("net_revenue"),
                    F.coalesce("anomaly_level", F.lit("Normal")).alias("anomaly_level"), "isolation_anomaly"))


def daily_outlook(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """Past and coming days in one table; columns of the other kind are NULL."""
    return actual.unionByName(predicted.withColumn("kind", F.lit("forecast")), allowMissingColumns=True)
