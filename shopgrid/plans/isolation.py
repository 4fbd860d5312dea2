"""Isolation-forest anomaly scores of the daily feature table.

Each tree's ψ rows are drawn by a seeded hash of (tree, day), so the draw is
reproducible and needs no driver-side sampling. Trees are grown in a grouped
map (one group per tree), collected (at most trees × (2ψ − 1) nodes, a few
hundred thousand numbers) and broadcast; scoring is a `mapInPandas` over the
feature rows. The threshold is the (1 − contamination) quantile of the scores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgrid.functions.groups import spread_groups
from shopgrid.operators.iforest import NODE_COLUMNS, Forest, build_trees
from shopgrid.plans.signals import IFOREST_FEATURES

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, size int")


def grow_forest(features: DataFrame, columns: list[str] = IFOREST_FEATURES, trees: int = 300,
                psi: int = 256, seed: int = 42) -> tuple[pd.DataFrame, int]:
    n = features.count()
    psi = max(1, min(psi, n))
    rows = features.select("full_date", *[F.col(c).cast("double").alias(c) for c in columns])
    draw = F.xxhash64(F.lit(seed), F.col("tree"), F.col("full_date"))
    pick = F.row_number().over(Window.partitionBy("tree").orderBy(draw, "full_date"))
    # every day is a candidate for every tree; each tree keeps the psi days of smallest hash
    per_tree = spread_groups(rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))), ["tree"])
    sample = (per_tree.withColumn("_pick", pick).filter(F.col("_pick") <= psi).drop("_pick", "full_date"))
    built = sample.groupBy("tree").applyInPandas(
        lambda pdf: build_trees(pdf, columns, psi, seed), NODE_SCHEMA)
    return built.toPandas()[NODE_COLUMNS], psi


def iforest_score(features: DataFrame, contamination: float = 0.02, trees: int = 300, psi: int = 256,
                  seed: int = 42) -> DataFrame:
    nodes, psi = grow_forest(features, IFOREST_FEATURES, trees, psi, seed)
    spark = features.sparkSession
    forest = spark.sparkContext.broadcast(Forest(nodes, psi))
    columns = list(IFOREST_FEATURES)

    def score(batches):
        f = forest.value
        for pdf in batches:
            out = pdf[["full_date", "revenue", "revenue_7d_avg"]].copy()
            out["anomaly_score"] = f.scores(pdf[columns].to_numpy(dtype=float)) if len(pdf) else []
            yield out

    schema = T.StructType([T.StructField("full_date", T.DateType()), T.StructField("revenue", T.DoubleType()),
                           T.StructField("revenue_7d_avg", T.DoubleType()),
                           T.StructField("anomaly_score", T.DoubleType())])
    scored = features.select("full_date", *[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(
        score, schema)
    threshold = scored.agg(F.percentile("anomaly_score", 1.0 - contamination)).first()[0]
    flag = F.col("anomaly_score") > F.lit(threshold)
    label = (F.when(flag & (F.col("revenue") > F.col("revenue_7d_avg")), "High")
             .when(flag & (F.col("revenue") < F.col("revenue_7d_avg")), "Low").otherwise("Normal"))
    return scored.select("full_date", "revenue", "revenue_7d_avg", "anomaly_score",
                         F.lit(threshold).alias("threshold"), flag.alias("is_anomaly"),
                         F.when(flag, -1).otherwise(1).alias("prediction"), label.alias("anomaly_label"))


def iforest_top(scored: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("anomaly_score").desc(), F.col("full_date")]
    top = scored.filter("is_anomaly").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "full_date", "revenue", "revenue_7d_avg", "anomaly_score", "anomaly_label")


def iforest_summary(scored: DataFrame, contamination: float = 0.02) -> DataFrame:
    t = scored.agg(F.count(F.lit(1)).cast("double").alias("total_days"),
                   F.count_if("is_anomaly").cast("double").alias("anomaly_days"))
    t = t.withColumn("anomaly_percentage", F.col("anomaly_days") / F.col("total_days") * 100) \
         .withColumn("contamination", F.lit(contamination))
    return t.unpivot([], ["total_days", "anomaly_days", "anomaly_percentage", "contamination"], "metric", "value")


def anomaly_agreement(ensemble: DataFrame, scored: DataFrame) -> DataFrame:
    """Days flagged by the ensemble (score ≥ 2) and by the forest: both, one, neither."""
    e = ensemble.select("full_date", (F.col("anomaly_score") >= 2).alias("ensemble_flag"))
    i = scored.select("full_date", F.col("is_anomaly").alias("iforest_flag"))
    j = e.join(i, "full_date", "full_outer")
    ef = F.coalesce(F.col("ensemble_flag"), F.lit(False))
    itf = F.coalesce(F.col("iforest_flag"), F.lit(False))
    cat = (F.when(ef & itf, "both").when(ef, "ensemble_only").when(itf, "iforest_only").otherwise("neither"))
    g = j.groupBy(cat.alias("agreement")).agg(F.count(F.lit(1)).cast("bigint").alias("days"))
    return g.withColumn("share_percent", F.round(F.col("days") / F.sum("days").over(Window.partitionBy()) * 100, 2))
