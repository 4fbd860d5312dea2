"""The dashboard feed and the forecast interval, on made-up days."""

import datetime

from shopgrid.plans import outlook

DAY = datetime.date(2024, 1, 1)
TESTS = "start date, step int, full_date date, revenue double, forecast_revenue double"


def backtests(spark):
    """Errors that grow with the horizon, alike for all starts."""
    rows = []
    for s in range(3):
        start = DAY + datetime.timedelta(30 * s)
        rows += [(start, step, start + datetime.timedelta(step), 100.0 * (1 + (step % 11 - 5) / 10 * (step / 365)), 100.0) for step in range(1, 366)]
    return spark.createDataFrame(rows, TESTS)


def test_intervals_widen_with_the_horizon_and_cover_unseen_days(spark):
    tests = backtests(spark)
    width = {r.horizon: r.high - r.low for r in outlook.interval_factors(tests).collect()}
    assert width[30] < width[90] < width[180] < width[365] < 1
    assert all(r.coverage_percent >= 88 for r in outlook.interval_coverage(tests).collect())


def test_forecast_days_have_an_interval_at_every_horizon(spark):
    predicted = spark.createDataFrame([(k, DAY, 50.0 * (k > 1)) for k in (1, 30, 31, 365, 400)], "step int, full_date date, forecast_revenue double")
    for tests in (backtests(spark), backtests(spark).filter("step < 80"), backtests(spark).limit(0)):
        found = outlook.with_interval(predicted, tests).collect()
        assert len(found) == 5 and all(0 <= r.forecast_low <= r.forecast_high and r.forecast_low <= r.forecast for r in found)


def test_past_days_carry_net_revenue_and_flags(spark):
    days = [DAY, DAY + datetime.timedelta(1)]
    daily = spark.createDataFrame([(d, 30.0, 2) for d in days], "full_date date, revenue double, orders long")
    fact = spark.createDataFrame([(days[0], 10.0, " Cancelled"), (days[0], 15.0, None), (days[0], 5.0, "Shipped"), (days[1], 30.0, "RETURNED")], "order_date date, revenue double, order_status string")
    anomalies = spark.createDataFrame([(days[1], "Warning")], "full_date date, anomaly_level string")
    isolated = spark.createDataFrame([(days[1], True)], "full_date date, is_anomaly boolean")
    actual = outlook.actual_days(daily, fact, anomalies, isolated)
    assert sorted(map(tuple, actual.collect())) == [(days[0], "actual", 30.0, 2, 20.0, "Normal", None), (days[1], "actual", 30.0, 2, 0.0, "Warning", True)]


def test_backtest_forecasts_days_after_its_start(spark):
    days = [(DAY + datetime.timedelta(i), 100.0 + i % 7) for i in range(700)]
    found = outlook.backtest(spark.createDataFrame(days, "full_date date, revenue double")).collect()
    assert len({r.start for r in found}) == 4 and {r.step for r in found} == set(range(1, 175))
    assert all((r.full_date - r.start).days == r.step for r in found)
    assert sum(abs(r.revenue - r.forecast_revenue) for r in found) / len(found) < 5
    assert outlook.backtest(spark.createDataFrame(days[:50], "full_date date, revenue double")).count() == 0
