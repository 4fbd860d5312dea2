"""Customer and product segmentation with k-means and MLlib's mixtures, the
clustering quality scores, principal components and segment profiles.

Quality scores are computed from per-cluster aggregates (one pass each):
inertia and Calinski-Harabasz from sums of squares, Davies-Bouldin from mean
member distances and centroid gaps. Silhouette is MLlib's exact silhouette
on squared Euclidean distance, which needs no pairwise distances.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.operators.kmeans import kmeans, nearest_center
from shopgrid.plans.rfm import finite_or_zero, standardise

CUSTOMER_SEGMENTS = ("Loyal High-Value Customers", "Occasional / Low-Value Customers")
PRODUCT_SEGMENTS = ("High-Value Products", "Low-Performance Products", "High-Margin Products",
                    "High-Selling / Low-Margin Products")
#: A clustering with a larger share of all rows in one cluster does not tell them apart.
ONE_CLUSTER_PERCENT = 90.0

PRODUCT_FEATURES = ["units_sold", "orders", "revenue", "cost", "profit", "profit_margin_percent"]
PRODUCT_SCALED = ["scaled_units_sold", "scaled_orders", "scaled_revenue", "scaled_cost", "scaled_profit",
                  "scaled_profit_margin"]


def with_vector(df: DataFrame, columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol="features").transform(df)


def sized(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """Coalesce to about rows_per_partition rows per partition (never more partitions than now).

    Iterative fits run one job per iteration; on a small entity table the
    per-task cost of many near-empty partitions dominates, while a large table
    keeps its partitions.
    """
    current = df.rdd.getNumPartitions()
    wanted = max(1, -(-df.count() // rows_per_partition))
    return df.coalesce(wanted) if wanted < current else df


def in_parallel(fn, items, workers: int = 8) -> list:
    """Run independent Spark fits as concurrent jobs of one session."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def best_kmeans(vectors: DataFrame, columns: list[str], ks: Sequence[int], starts: int = 20) -> list[np.ndarray]:
    """For each number of clusters, the centers with the lowest sum of squares of several starts."""
    runs = kmeans(vectors, columns, [k for k in ks for _ in range(starts)])
    return [min(runs[i:i + starts], key=lambda run: run[0])[1] for i in range(0, len(runs), starts)]


def centers_of(assigned: DataFrame, columns: list[str]) -> list[list[float]]:
    """Member means per cluster id 0..k-1 (one small aggregate)."""
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in columns]).collect()
    k = max(r["cluster"] for r in rows) + 1
    out = [[0.0] * len(columns) for _ in range(k)]
    for r in rows:
        out[r["cluster"]] = [float(r[c]) for c in columns]
    return out


def _dist_sq(columns: list[str], center_col: str):
    parts = [F.pow(F.col(c) - F.element_at(F.col(center_col), i + 1), 2) for i, c in enumerate(columns)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def cluster_scores(assigned: DataFrame, columns: list[str]) -> dict:
    """inertia, silhouette (squared Euclidean), Calinski-Harabasz, Davies-Bouldin, cluster count."""
    centers = centers_of(assigned, columns)
    k = len(centers)
    lit_centers = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    with_c = assigned.withColumn("_c", F.element_at(lit_centers, F.col("cluster") + 1))
    d2 = _dist_sq(columns, "_c")
    per = with_c.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(d2).alias("ss"),
                                        F.avg(F.sqrt(d2)).alias("spread")).collect()
    n_by = {r["cluster"]: r["n"] for r in per}
    n = sum(n_by.values())
    inertia = float(sum(r["ss"] for r in per))
    grand = np.average(np.array(centers), axis=0, weights=[n_by.get(i, 0) for i in range(k)])
    between = float(sum(n_by.get(i, 0) * np.sum((np.array(c) - grand) ** 2) for i, c in enumerate(centers)))
    live = [i for i in range(k) if n_by.get(i, 0) > 0]
    ch = db = sil = None
    if len(live) >= 2 and n > len(live):
        ch = (between / (len(live) - 1)) / (inertia / (n - len(live))) if inertia > 0 else None
        spread = {r["cluster"]: r["spread"] for r in per}
        ratios = []
        for i in live:
            worst = 0.0
            for j in live:
                if i != j:
                    gap = float(np.linalg.norm(np.array(centers[i]) - np.array(centers[j])))
                    worst = max(worst, (spread[i] + spread[j]) / gap if gap > 0 else math.inf)
            ratios.append(worst)
        db = float(np.mean(ratios))
        vec = assigned if "features" in assigned.columns else with_vector(assigned, columns)
        sil = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                  distanceMeasure="squaredEuclidean").evaluate(vec)
    return {"clusters": len(live), "inertia": inertia, "silhouette_score": sil,
            "calinski_harabasz_score": ch, "davies_bouldin_score": db}


class Segmentation:
    """A k-means segmentation of scaled features with named segments."""

    def __init__(self, scaled: DataFrame, id_col: str, columns: list[str], k: int, starts: int = 20):
        self.id_col = id_col
        self.columns = columns
        self.vectors = sized(with_vector(scaled, columns)).persist()
        self.vectors.count()  # fill the cache once, before the iterations read it
        found, = best_kmeans(self.vectors, columns, [k], starts)
        self.assigned = self.vectors.withColumn("cluster", nearest_center(columns, found))
        self.centers = centers_of(self.assigned, columns)

    def names(self, rule) -> dict[int, str]:
        return rule(self.centers, self.columns)

    def labelled(self, rule) -> DataFrame:
        names = self.names(rule)
        m = F.create_map(*[x for cid, name in names.items() for x in (F.lit(cid), F.lit(name))])
        return self.assigned.select(self.id_col, "cluster", m[F.col("cluster")].alias("segment"))

    def centers_frame(self, rule, entity: str) -> DataFrame:
        names = self.names(rule)
        rows = [(entity, cid, names[cid], *[float(v) for v in c]) for cid, c in enumerate(self.centers)]
        schema = "entity string, cluster int, segment string, " + ", ".join(f"{c} double" for c in self.columns)
        return self.assigned.sparkSession.createDataFrame(rows, schema)


def customer_rule(centers, columns) -> dict[int, str]:
    m = columns.index("scaled_monetary")
    top = max(range(len(centers)), key=lambda i: (centers[i][m], -i))
    return {i: CUSTOMER_SEGMENTS[0] if i == top else CUSTOMER_SEGMENTS[1] for i in range(len(centers))}


def product_rule(centers, columns) -> dict[int, str]:
    r = columns.index("scaled_revenue")
    mg = columns.index("scaled_profit_margin")
    ids = list(range(len(centers)))
    high = max(ids, key=lambda i: (centers[i][r], -i))
    low = min([i for i in ids if i != high], key=lambda i: (centers[i][r], i))
    rest = [i for i in ids if i not in (high, low)]
    names = {high: PRODUCT_SEGMENTS[0], low: PRODUCT_SEGMENTS[1]}
    if rest:
        margin_first = sorted(rest, key=lambda i: (-centers[i][mg], i))
        names[margin_first[0]] = PRODUCT_SEGMENTS[2]
        for i in margin_first[1:]:
            names[i] = PRODUCT_SEGMENTS[3]
    return names


def product_features(report: DataFrame) -> DataFrame:
    """log1p of clipped volume and money measures, raw margin, all standardised."""
    clean = report.select("product_id", *[finite_or_zero(c).alias(c) for c in PRODUCT_FEATURES])
    logged = clean.select("product_id",
                          *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in PRODUCT_FEATURES[:-1]],
                          "profit_margin_percent")
    return standardise(logged, "product_id", PRODUCT_FEATURES, PRODUCT_SCALED)


def segment_profile(labelled: DataFrame, raw: DataFrame, id_col: str, measures: list[str],
                    count_name: str, totals: list[str] = ()) -> DataFrame:
    j = labelled.join(raw, id_col)
    g = j.groupBy("cluster", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        *[F.avg(c).alias(f"avg_{c}") for c in measures],
        *[F.sum(c).alias(f"total_{c}") for c in totals])
    share = F.col(count_name) / F.sum(count_name).over(Window.partitionBy()) * 100
    return g.select("cluster", "segment", count_name, F.round(share, 2).alias("percentage"),
                    *[f"avg_{c}" for c in measures], *[f"total_{c}" for c in totals]).orderBy("cluster")


def pca_2d(scaled: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Projection on the two leading eigenvectors of the population covariance."""
    d = len(columns)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    aggs += [F.avg(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(columns)
             for j, b in enumerate(columns) if i <= j]
    r = scaled.agg(*aggs).first().asDict()
    mean = np.array([r[f"m{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (r[f"p{i}_{j}"] or 0.0) - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(d):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    total = float(vals.sum()) or 1.0

    def proj(j):
        e = F.lit(0.0)
        for i, c in enumerate(columns):
            e = e + F.col(c) * F.lit(float(vecs[i, j]))
        return e

    return scaled.select(id_col, proj(0).alias("pc1"), proj(1).alias("pc2"),
                         F.lit(float(vals[0]) / total).alias("explained_variance_ratio_1"),
                         F.lit(float(vals[1]) / total).alias("explained_variance_ratio_2"))


def kmeans_sweep(vectors: DataFrame, columns: list[str], ks=range(2, 11), starts: int = 10) -> DataFrame:
    def one(found):
        k = len(found)
        s = cluster_scores(vectors.withColumn("cluster", nearest_center(columns, found)), columns)
        return ("KMeans", k, s["clusters"], 0, 0.0, s["silhouette_score"], s["calinski_harabasz_score"],
                s["davies_bouldin_score"], s["inertia"])

    rows = in_parallel(one, best_kmeans(vectors, columns, ks, starts), workers=3)
    schema = ("model string, k int, clusters int, noise_points bigint, noise_percent double, "
              "silhouette_score double, calinski_harabasz_score double, davies_bouldin_score double, inertia double")
    return vectors.sparkSession.createDataFrame(rows, schema)


def gmm_sweep(vectors: DataFrame, columns: list[str], ks=range(2, 11), seed: int = 42) -> DataFrame:
    n = vectors.count()
    d = len(columns)
    def one(k):
        model = GaussianMixture(k=k, seed=seed, maxIter=100, tol=1e-3, featuresCol="features",
                                predictionCol="cluster").fit(vectors)
        assigned = model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int"))
        s = cluster_scores(assigned, columns)
        ll = model.summary.logLikelihood
        p = (k - 1) + k * d + k * d * (d + 1) / 2
        return ("GMM", k, s["clusters"], 0, 0.0, s["silhouette_score"], s["calinski_harabasz_score"],
                s["davies_bouldin_score"], 2 * p - 2 * ll, p * math.log(n) - 2 * ll)

    rows = in_parallel(one, list(ks))
    schema = ("model string, k int, clusters int, noise_points bigint, noise_percent double, "
              "silhouette_score double, calinski_harabasz_score double, davies_bouldin_score double, "
              "aic double, bic double")
    return vectors.sparkSession.createDataFrame(rows, schema)


def clustering_comparison(*sweeps: DataFrame) -> DataFrame:
    """Union of the sweeps with missing columns empty; exactly one row, the best silhouette, is marked.

    A density clustering that puts nearly all points into one cluster scores
    high without telling them apart. Rows with a ``largest_cluster_percent``
    above ``ONE_CLUSTER_PERCENT``, or with fewer than two clusters, are
    therefore no candidates.
    """
    out = sweeps[0]
    for s in sweeps[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    setting = [c for c in ("model", "k", "eps", "min_samples") if c in out.columns]
    candidates = out.filter((F.col("clusters") >= 2) & F.col("silhouette_score").isNotNull())
    if "largest_cluster_percent" in out.columns:
        candidates = candidates.filter(F.coalesce("largest_cluster_percent", F.lit(0.0)) <= ONE_CLUSTER_PERCENT)
    best = candidates.orderBy(F.col("silhouette_score").desc(), *setting).first()
    mark = F.lit(best is not None)
    for c in setting if best else []:
        mark = mark & F.col(c).eqNullSafe(F.lit(best[c]))
    return out.withColumn("is_best", mark)
