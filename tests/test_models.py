"""Decomposition, isolation forest, clustering laws and tree evaluation on small built data."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shopgrid.operators.iforest import Forest, build_trees
from shopgrid.operators.stl import StlParams, stl
from shopgrid.plans import decomposition, segments


def test_stl_parts_add_up_and_recover_the_wave():
    rng = np.random.default_rng(7)
    t = np.arange(3 * 365)
    wave = 20 * np.sin(2 * np.pi * t / 365)
    y = 200 + 0.1 * t + wave + rng.normal(0, 1, t.size)
    trend, season, resid = stl(y, StlParams(period=365))
    assert np.allclose(trend + season + resid, y)
    assert np.corrcoef(season, wave)[0, 1] > 0.9
    assert abs(np.polyfit(t, trend, 1)[0] - 0.1) < 0.02


def test_stl_skips_short_series(spark):
    days = pd.DataFrame({"full_date": pd.date_range("2024-01-01", periods=100).date,
                         "revenue": np.arange(100, dtype=float)})
    out = decomposition.stl_decompose(spark.createDataFrame(days)).toPandas()
    assert len(out) == 100 and out["trend"].isna().all()


def test_stl_many_series_at_once(spark):
    rows = []
    for s in range(3):
        for i in range(2 * 365 + 10):
            rows.append((s, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(100 + s + np.sin(i / 58.0))))
    df = spark.createDataFrame(rows, "series int, full_date date, revenue double")
    out = decomposition.stl_decompose(df, ["series"]).toPandas()
    assert out.groupby("series").size().tolist() == [740, 740, 740]
    assert np.allclose(out.trend + out.seasonal + out.resid, out.observed)


def test_iforest_flags_a_planted_outlier():
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (500, 4))
    x[0] = [9, -9, 9, -9]
    nodes = [build_trees(pd.DataFrame(np.c_[np.full(256, t), x[rng.choice(500, 256, replace=False)]],
                                      columns=["tree", "a", "b", "c", "d"]), ["a", "b", "c", "d"], 256, 1)
             for t in range(100)]
    forest = Forest(pd.concat(nodes), 256)
    s = forest.scores(x)
    assert s.argmax() == 0 and s[0] > 0.7
    assert np.median(s) < 0.5


def test_kmeans_laws_and_names(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(0, 0.3, (60, 2))
    b = rng.normal(4, 0.3, (40, 2))
    pts = np.vstack([a, b])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)],
                               "id long, scaled_monetary double, scaled_other double")
    seg = segments.Segmentation(df, "id", ["scaled_monetary", "scaled_other"], k=2, starts=4)
    lab = seg.labelled(segments.customer_rule).toPandas().set_index("id")
    assert lab.loc[70, "segment"] == segments.CUSTOMER_SEGMENTS[0]
    assert lab.loc[0, "segment"] == segments.CUSTOMER_SEGMENTS[1]
    centers = np.array(seg.centers)
    assigned = seg.assigned.select("id", "cluster").toPandas().set_index("id")["cluster"]
    nearest = np.argmin(((pts[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
    assert (nearest == assigned.sort_index().to_numpy()).all()
    scores = segments.cluster_scores(seg.assigned, seg.columns)
    assert scores["silhouette_score"] > 0.8 and scores["davies_bouldin_score"] < 0.5


def test_pca_axes_are_signed_and_ordered(spark):
    rng = np.random.default_rng(2)
    z = rng.normal(0, 1, (300, 1))
    pts = np.hstack([z * 3 + rng.normal(0, 0.1, (300, 1)), -z * 3, rng.normal(0, 0.5, (300, 1))])
    pts = pts - pts.mean(axis=0)
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id long, a double, b double, c double")
    out = segments.pca_2d(df, "id", ["a", "b", "c"]).toPandas()
    r1, r2 = out.explained_variance_ratio_1[0], out.explained_variance_ratio_2[0]
    assert r1 > 0.95 and r1 + r2 <= 1.0 + 1e-9
    assert np.corrcoef(out.pc1, pts[:, 0])[0, 1] > 0.99
