"""Customer RFM features: recency, frequency, monetary and four more, their
statistics, histograms, log transform, standardisation and correlations.

Whole-population constants (latest order date, minima, means, standard
deviations) are one-row aggregates read back as scalars and applied as
literals, so no step ever gathers customers into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrid.functions.measures import safe_div
from shopgrid.plans.trends import describe

FEATURES = ["recency", "frequency", "monetary", "profit", "units_bought", "avg_order_value",
            "profit_margin"]
LOGGED = FEATURES[:-1]
MODEL_COLUMNS = [f"log_{c}" for c in LOGGED] + ["profit_margin"]
SCALED = [f"scaled_{c}" for c in FEATURES]


def rfm(performance: DataFrame) -> DataFrame:
    """Seven features per customer, relative to the day after the latest order."""
    base = performance.filter(F.col("customer_id").isNotNull() & F.col("orders").isNotNull()
                              & F.col("revenue").isNotNull() & F.col("last_order_date").isNotNull())
    latest = base.agg(F.max("last_order_date")).first()[0]
    analysis = (latest or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    margin = F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(safe_div("profit", "revenue") * 100)
    return base.select(
        "customer_id",
        F.datediff(F.lit(analysis), F.col("last_order_date")).cast("int").alias("recency"),
        F.col("orders").cast("bigint").alias("frequency"),
        F.col("revenue").alias("monetary"), "profit",
        F.col("units_bought").cast("bigint").alias("units_bought"),
        F.col("average_order_value").alias("avg_order_value"),
        margin.alias("profit_margin"),
        F.lit(analysis).alias("analysis_date"))


def rfm_stats(features: DataFrame) -> DataFrame:
    return describe(features, FEATURES, "feature")


def log_shifts(features: DataFrame) -> dict[str, float]:
    """shift = |min| + 1 when the minimum is ≤ 0, else 0, per logged feature."""
    mins = features.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in LOGGED]).first().asDict()
    return {c: (abs(v) + 1.0 if v is not None and v <= 0 else 0.0) for c, v in mins.items()}


def log_transform(features: DataFrame) -> DataFrame:
    shifts = log_shifts(features)
    return features.select(
        "customer_id",
        *[F.log1p(F.col(c).cast("double") + F.lit(shifts[c])).alias(f"log_{c}") for c in LOGGED],
        F.col("profit_margin").cast("double").alias("profit_margin"))


def finite_or_zero(c: str):
    x = F.col(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def standardise(df: DataFrame, id_col: str, columns: list[str], out_names: list[str]) -> DataFrame:
    """(v − mean) / population std per column; missing or infinite values count as 0."""
    clean = df.select(id_col, *[finite_or_zero(c).alias(c) for c in columns])
    stats = clean.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first().asDict()
    cols = []
    for c, name in zip(columns, out_names):
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        cols.append((F.lit(0.0) if s == 0 else (F.col(c) - F.lit(m)) / F.lit(s)).alias(name))
    return clean.select(id_col, *cols)


def rfm_log_scaled(features: DataFrame) -> DataFrame:
    return standardise(log_transform(features), "customer_id", MODEL_COLUMNS, SCALED)


def feature_correlation(features: DataFrame) -> DataFrame:
    """7×7 Pearson matrix of the transformed features, long form, 3 decimals."""
    logged = log_transform(features)
    cols = MODEL_COLUMNS
    aggs = [F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    aggs += [F.corr(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    wide = logged.agg(*aggs)
    entries = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            live = (F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0)
            val = F.lit(1.0) if i == j else F.col(f"c_{min(i, j)}_{max(i, j)}")
            entries.append(F.struct(F.lit(cols[i]).alias("feature_a"), F.lit(cols[j]).alias("feature_b"),
                                    F.when(live, F.round(val, 3)).alias("correlation")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def rfm_histograms(features: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max of each raw and log series; empty bins count 0."""
    logged = log_transform(features)
    series = features.select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES]).join(
        logged.select("customer_id", *[f"log_{c}" for c in LOGGED],
                      F.col("profit_margin").alias("log_profit_margin")), "customer_id")
    names = FEATURES + [f"log_{c}" for c in FEATURES]
    long = series.unpivot("customer_id", names, "feature", "value").filter(F.col("value").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ranges = ranges.withColumn("width", width)
    binned = long.join(F.broadcast(ranges), "feature").withColumn(
        "bin", F.when(F.col("width") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    grid = ranges.select("feature", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_end"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    order[F.col("feature")].alias("_o"))
            .orderBy("_o", "bin").drop("_o"))
