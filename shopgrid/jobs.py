"""Runnable jobs: each takes (spark, source_dir) and returns its result DataFrame.

`source_dir` holds the raw shop extracts as parquet (one `<name>.parquet`
per table). Each source has a lasting warehouse below the session's checkpoint
dir. Jobs that load it merge into what is there; jobs that report on it read the
published tables, and load first when the extracts have changed. Marts,
features, segments and basket tables are written beside the warehouse tables
once, and read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.operators.trees import TreeEnsemble
from shopgrid.plans import (approx, customers, decomposition, density, forecast, incremental, isolation,
                            losses, outlook, pricing, products, quality, recommendations, retention, sales, scores, segments, signals, star, trends, warehouse)
from shopgrid.plans import baskets as basket_plan
from shopgrid.plans import rfm as rfm_plan
from shopgrid.session import checkpoint_dir


def _wh(spark: SparkSession, source_dir: str) -> warehouse.Warehouse:
    return warehouse.published(spark, source_dir)


def _x(spark: SparkSession, source_dir: str) -> star.Extracts:
    return star.Extracts.read(spark, source_dir)


# ---------------------------------------------------------------- load

def staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.staging_load(spark, source_dir, warehouse.default_warehouse_dir(spark, source_dir))


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.warehouse_load(spark, source_dir, warehouse.default_warehouse_dir(spark, source_dir))


def warehouse_column_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every warehouse column, as joins are planned with."""
    return warehouse.column_stats(_wh(spark, source_dir))


def merge_dim_category(spark, source_dir):
    return _wh(spark, source_dir).dim("dim_category")


def merge_dim_supplier(spark, source_dir):
    return _wh(spark, source_dir).dim("dim_supplier")


def merge_dim_employee(spark, source_dir):
    return _wh(spark, source_dir).dim("dim_employee")


def merge_dim_customer(spark, source_dir):
    return _wh(spark, source_dir).dim("dim_customer")


def merge_dim_product(spark, source_dir):
    return _wh(spark, source_dir).dim("dim_product")


def load_dim_date(spark, source_dir):
    return _wh(spark, source_dir).dim("dim_date")


def build_fact_sales(spark, source_dir):
    return _wh(spark, source_dir).fact


def rejected_lines(spark, source_dir):
    """Quarantined order lines: those that the fact leaves out, with all reasons."""
    return _wh(spark, source_dir).rejected


# ---------------------------------------------------------------- quality

def dq_row_counts(spark, source_dir):
    return warehouse.warehouse_counts(_wh(spark, source_dir))


def dq_null_audit(spark, source_dir):
    return quality.dq_null_audit(_wh(spark, source_dir).fact)


def dq_report(spark, source_dir):
    return quality.dq_report(_x(spark, source_dir), _wh(spark, source_dir).fact)


def dq_duplicate_details(spark, source_dir):
    return quality.dq_duplicate_details(_x(spark, source_dir).order_details)


def raw_vs_warehouse(spark, source_dir):
    x = _x(spark, source_dir)
    return sales.raw_vs_warehouse(x.order_details, x.store_orders, _wh(spark, source_dir).fact)


# ---------------------------------------------------------------- sales

def sales_daily(spark, source_dir):
    wh = _wh(spark, source_dir)
    return wh.derived("sales_daily", lambda: sales.sales_daily(wh.fact))


def daily_sales(spark, source_dir):
    return sales.daily_sales(_wh(spark, source_dir).fact)


def sales_kpis(spark, source_dir):
    return sales.sales_kpis(_wh(spark, source_dir).fact)


def revenue_by_month(spark, source_dir):
    return sales.revenue_by_month(_wh(spark, source_dir).fact)


def revenue_by_year(spark, source_dir):
    return sales.revenue_by_year(_wh(spark, source_dir).fact)


def revenue_by_status(spark, source_dir):
    return sales.revenue_by_status(_wh(spark, source_dir).fact)


def revenue_by_country(spark, source_dir):
    wh = _wh(spark, source_dir)
    return sales.revenue_by_country(wh.fact, wh.dim("dim_customer"))


def revenue_by_employee(spark, source_dir):
    wh = _wh(spark, source_dir)
    return sales.revenue_by_employee(wh.fact, wh.dim("dim_employee"))


def annual_growth(spark, source_dir):
    return sales.annual_growth(_wh(spark, source_dir).fact)


def revenue_cagr(spark, source_dir):
    return sales.revenue_cagr(_wh(spark, source_dir).fact)


def status_mix(spark, source_dir):
    return sales.status_mix(_x(spark, source_dir).store_orders)


def net_revenue(spark, source_dir):
    return sales.net_revenue(_wh(spark, source_dir).fact)


def kpi_cube(spark, source_dir):
    wh = _wh(spark, source_dir)
    return sales.kpi_cube(wh.fact, wh.dim("dim_product"), wh.dim("dim_customer"))


def price_waterfall(spark, source_dir):
    """From list price to profit, step by step, for every product."""
    wh = _wh(spark, source_dir)
    return pricing.price_waterfall(wh.fact, wh.dim("dim_product"))


def revenue_bridge(spark, source_dir):
    """Yearly revenue growth of each category by volume, price, and products added or dropped."""
    wh = _wh(spark, source_dir)
    return pricing.revenue_bridge(wh.fact, wh.dim("dim_product"))


def lost_sales_drivers(spark, source_dir):
    """Products, places and people with more cancelled and returned orders than chance explains."""
    wh = _wh(spark, source_dir)
    return losses.lost_sales_drivers(wh.derived("value_losses", lambda: losses.value_losses(wh.fact, wh.dim("dim_product"), wh.dim("dim_customer"))))


def peak_share(spark, source_dir):
    return sales.peak_share(sales_daily(spark, source_dir))


# ---------------------------------------------------------------- customers

def customer_performance(spark, source_dir):
    wh = _wh(spark, source_dir)
    return wh.derived("customer_performance", lambda: customers.customer_performance(wh.fact, wh.dim("dim_customer")))


def customer_report(spark, source_dir):
    wh = _wh(spark, source_dir)
    return customers.customer_report(wh.fact, wh.dim("dim_customer"))


def top_customers(spark, source_dir):
    wh = _wh(spark, source_dir)
    return customers.top_customers(wh.fact, wh.dim("dim_customer"))


def customers_by_country(spark, source_dir):
    wh = _wh(spark, source_dir)
    return customers.customers_by_country(wh.fact, wh.dim("dim_customer"))


def customer_lifetime(spark, source_dir):
    wh = _wh(spark, source_dir)
    return customers.customer_lifetime(wh.fact, wh.dim("dim_customer"))


def order_frequency(spark, source_dir):
    return customers.order_frequency(_wh(spark, source_dir).fact)


def cohort_retention(spark, source_dir):
    """How many customers of each first-purchase month buy again in every later month, and for how much."""
    return retention.cohort_retention(_wh(spark, source_dir).fact)


def rfm_base(spark, source_dir):
    wh = _wh(spark, source_dir)
    return customers.rfm_base(wh.fact, wh.dim("dim_customer"))


# ---------------------------------------------------------------- products

def product_report(spark, source_dir):
    wh = _wh(spark, source_dir)
    return wh.derived("product_performance", lambda: products.product_report(
        wh.fact, wh.dim("dim_product"), wh.dim("dim_category"), wh.dim("dim_supplier")))


def top_products_revenue(spark, source_dir):
    return products.top_products_revenue(product_report(spark, source_dir))


def top_products_profit(spark, source_dir):
    return products.top_products_profit(product_report(spark, source_dir))


def category_report(spark, source_dir):
    wh = _wh(spark, source_dir)
    return products.category_report(wh.fact, wh.dim("dim_product"), wh.dim("dim_category"))


def supplier_report(spark, source_dir):
    wh = _wh(spark, source_dir)
    return products.supplier_report(wh.fact, wh.dim("dim_product"), wh.dim("dim_supplier"))


def category_year(spark, source_dir):
    wh = _wh(spark, source_dir)
    return products.category_year(wh.fact, wh.dim("dim_product"), wh.dim("dim_category"))


# ---------------------------------------------------------------- daily series

def _daily(spark, source_dir):
    return sales_daily(spark, source_dir)


def rolling_mean_30_partial(spark, source_dir):
    return trends.rolling_mean_30_partial(_daily(spark, source_dir))


def describe_measures(spark, source_dir):
    return trends.describe_measures(_daily(spark, source_dir))


def top_revenue_days(spark, source_dir):
    return trends.top_revenue_days(_daily(spark, source_dir))


def top_profit_days(spark, source_dir):
    return trends.top_profit_days(_daily(spark, source_dir))


def daily_trend_features(spark, source_dir):
    return trends.daily_trend_features(_daily(spark, source_dir))


def linear_trend(spark, source_dir):
    return trends.linear_trend(_daily(spark, source_dir))


def monthly_performance(spark, source_dir):
    return trends.monthly_performance(_daily(spark, source_dir))


def top_months(spark, source_dir):
    return trends.top_months(monthly_performance(spark, source_dir))


def bottom_months(spark, source_dir):
    return trends.bottom_months(monthly_performance(spark, source_dir))


def key_metrics(spark, source_dir):
    return trends.key_metrics(_daily(spark, source_dir))


def category_daily_trends(spark, source_dir):
    wh = _wh(spark, source_dir)
    return trends.category_daily_trends(trends.category_daily_totals(wh.fact, wh.dim("dim_product")))


def season_month(spark, source_dir):
    return trends.season_profile(_daily(spark, source_dir), "month")


def season_weekday(spark, source_dir):
    return trends.season_profile(_daily(spark, source_dir), "weekday")


def season_quarter(spark, source_dir):
    return trends.season_profile(_daily(spark, source_dir), "quarter")


def daily_gap_fill(spark, source_dir):
    return trends.daily_gap_fill(_daily(spark, source_dir))


def anomaly_signals(spark, source_dir):
    return signals.anomaly_signals(_daily(spark, source_dir))


def signal_counts(spark, source_dir):
    return signals.signal_counts(anomaly_signals(spark, source_dir))


def iforest_features(spark, source_dir):
    return signals.iforest_features(_daily(spark, source_dir))


def forecast_features(spark, source_dir):
    return signals.forecast_features(_daily(spark, source_dir))


def seasonal_naive(spark, source_dir):
    return signals.seasonal_naive(forecast_features(spark, source_dir))


# ---------------------------------------------------------------- market basket

def _basket(spark, source_dir, min_product_orders: int = basket_plan.DEFAULT_MIN_PRODUCT_ORDERS):
    wh = _wh(spark, source_dir)
    return basket_plan.BasketAnalysis(wh.fact, wh.dim("dim_product"), min_product_orders, wh.derived)


def frequent_products(spark, source_dir):
    return _basket(spark, source_dir).frequent


def baskets(spark, source_dir):
    return _basket(spark, source_dir).baskets()


def product_pairs(spark, source_dir):
    return _basket(spark, source_dir).pairs()


def pair_metrics(spark, source_dir):
    return _wh(spark, source_dir).derived("pair_metrics", lambda: _basket(spark, source_dir).metrics())


def association_rules(spark, source_dir):
    return _wh(spark, source_dir).derived("association_rules", lambda: basket_plan.association_rules(pair_metrics(spark, source_dir)))


def basket_summary(spark, source_dir):
    return basket_plan.basket_summary(pair_metrics(spark, source_dir), association_rules(spark, source_dir))


def top_pairs_report(spark, source_dir):
    return basket_plan.top_pairs_report(pair_metrics(spark, source_dir))


def top_rules_report(spark, source_dir):
    return basket_plan.top_rules_report(association_rules(spark, source_dir))


def pair_support_distribution(spark, source_dir):
    return basket_plan.pair_support_distribution(_basket(spark, source_dir).pairs())


def rule_significance(spark, source_dir):
    b = _basket(spark, source_dir)
    return basket_plan.rule_significance(b.pairs(), b.frequent, b.total_orders)


def significant_rules(spark, source_dir):
    """Association rules that rest on enough orders and a significant pair."""
    b = _basket(spark, source_dir)
    return basket_plan.significant_rules(association_rules(spark, source_dir), basket_plan.rule_significance(b.pairs(), b.frequent, b.total_orders))


def customer_recommendations(spark, source_dir):
    """Five products for each customer that significant rules suggest and the customer never bought."""
    return recommendations.customer_recommendations(_wh(spark, source_dir).fact, significant_rules(spark, source_dir))


# ---------------------------------------------------------------- customer features and segments

def rfm(spark, source_dir):
    return _wh(spark, source_dir).derived("rfm", lambda: rfm_plan.rfm(customer_performance(spark, source_dir)))


def rfm_stats(spark, source_dir):
    return rfm_plan.rfm_stats(rfm(spark, source_dir))


def rfm_histograms(spark, source_dir):
    return rfm_plan.rfm_histograms(rfm(spark, source_dir))


def rfm_log_scaled(spark, source_dir):
    return _wh(spark, source_dir).derived("rfm_log_scaled", lambda: rfm_plan.rfm_log_scaled(rfm(spark, source_dir)))


def feature_correlation(spark, source_dir):
    return rfm_plan.feature_correlation(rfm(spark, source_dir))


_SEGMENTATIONS: dict = {}


def _memo(spark, source_dir, what, build):
    key = (spark.sparkContext.applicationId, _wh(spark, source_dir).path(what))
    if key not in _SEGMENTATIONS:
        _SEGMENTATIONS[key] = build()
    return _SEGMENTATIONS[key]


def customer_segmentation(spark, source_dir) -> segments.Segmentation:
    return _memo(spark, source_dir, "customers", lambda: segments.Segmentation(
        rfm_log_scaled(spark, source_dir), "customer_id", rfm_plan.SCALED, k=2))


def product_segmentation(spark, source_dir) -> segments.Segmentation:
    return _memo(spark, source_dir, "products", lambda: segments.Segmentation(
        product_features(spark, source_dir), "product_id", segments.PRODUCT_SCALED, k=4))


def customer_segments(spark, source_dir):
    return _wh(spark, source_dir).derived("customer_segments", lambda: customer_segmentation(spark, source_dir).labelled(segments.customer_rule))


def customer_segment_profile(spark, source_dir):
    feats = rfm(spark, source_dir)
    return segments.segment_profile(customer_segments(spark, source_dir), feats, "customer_id",
                                    rfm_plan.FEATURES, "customers")


def product_features(spark, source_dir):
    return segments.product_features(product_report(spark, source_dir))


def product_segments(spark, source_dir):
    return _wh(spark, source_dir).derived("product_segments", lambda: product_segmentation(spark, source_dir).labelled(segments.product_rule))


def product_segment_profile(spark, source_dir):
    rep = product_report(spark, source_dir)
    return segments.segment_profile(product_segments(spark, source_dir), rep, "product_id",
                                    segments.PRODUCT_FEATURES, "products", totals=["revenue", "profit"])


def kmeans_centers(spark, source_dir):
    c = customer_segmentation(spark, source_dir).centers_frame(segments.customer_rule, "customers")
    p = product_segmentation(spark, source_dir).centers_frame(segments.product_rule, "products")
    return c.unionByName(p, allowMissingColumns=True)


def pca_2d(spark, source_dir):
    return segments.pca_2d(rfm_log_scaled(spark, source_dir), "customer_id", rfm_plan.SCALED)


def product_pca_2d(spark, source_dir):
    """Products on their first two principal components, with their segment."""
    places = segments.pca_2d(product_features(spark, source_dir), "product_id", segments.PRODUCT_SCALED)
    named = product_segments(spark, source_dir).select("product_id", "segment")
    return places.join(named, "product_id", "left").select(
        "product_id", "pc1", "pc2", "segment", "explained_variance_ratio_1", "explained_variance_ratio_2")


def segment_sizes(spark, source_dir):
    c = customer_segments(spark, source_dir).groupBy("segment").count().withColumn("entity", F.lit("customers"))
    p = product_segments(spark, source_dir).groupBy("segment").count().withColumn("entity", F.lit("products"))
    return (c.unionByName(p).select("entity", "segment", F.col("count").cast("bigint").alias("rows"))
            .orderBy("entity", F.col("rows").desc(), "segment"))


def cluster_quality(spark, source_dir):
    """Scores of both segmentations.

    The Euclidean silhouette needs all distances between rows, so it is given for the products, whose number is bounded.
    """
    rows = []
    for entity, seg in [("customers", customer_segmentation(spark, source_dir)),
                        ("products", product_segmentation(spark, source_dir))]:
        s = segments.cluster_scores(seg.assigned, seg.columns)
        exact = scores.clustering_scores(seg.assigned.withColumn("entity", F.lit(entity)), seg.id_col, seg.columns, ["entity"]).first() if entity == "products" else None
        rows.append((entity, len(seg.centers), s["inertia"], s["silhouette_score"], exact and exact.silhouette_score,
                     s["calinski_harabasz_score"], s["davies_bouldin_score"]))
    return spark.createDataFrame(rows, "entity string, k int, inertia double, silhouette_score double, euclidean_silhouette_score double, "
                                       "calinski_harabasz_score double, davies_bouldin_score double")


def segment_value_share(spark, source_dir):
    from pyspark.sql import Window
    perf = customer_performance(spark, source_dir).select("customer_id", "revenue", "profit")
    rep = product_report(spark, source_dir).select("product_id", "revenue", "profit")
    c = customer_segments(spark, source_dir).join(perf, "customer_id").withColumn("entity", F.lit("customers"))
    p = product_segments(spark, source_dir).join(rep, "product_id").withColumn("entity", F.lit("products"))
    both = c.select("entity", "segment", "revenue", "profit").unionByName(
        p.select("entity", "segment", "revenue", "profit"))
    g = both.groupBy("entity", "segment").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    w = Window.partitionBy("entity")
    return g.select("entity", "segment", F.round("revenue", 2).alias("revenue"), F.round("profit", 2).alias("profit"),
                    F.round(F.col("revenue") / F.sum("revenue").over(w) * 100, 2).alias("revenue_share_percent"),
                    F.round(F.col("profit") / F.sum("profit").over(w) * 100, 2).alias("profit_share_percent")
                    ).orderBy("entity", "segment")


def kmeans_sweep(spark, source_dir):
    seg = customer_segmentation(spark, source_dir)
    return _memo(spark, source_dir, "kmeans_sweep",
                 lambda: segments.kmeans_sweep(seg.vectors, seg.columns).cache())


def gmm_sweep(spark, source_dir):
    seg = customer_segmentation(spark, source_dir)
    return _memo(spark, source_dir, "gmm_sweep", lambda: segments.gmm_sweep(seg.vectors, seg.columns).cache())


def dbscan_sweep(spark, source_dir):
    """DBSCAN of the log-scaled customer features over the radius and minimum-size grid."""
    return _memo(spark, source_dir, "dbscan_sweep", lambda: density.dbscan_sweep(
        rfm_log_scaled(spark, source_dir), "customer_id", rfm_plan.SCALED).cache())


def product_dbscan(spark, source_dir):
    """DBSCAN of the products over the same grid, with exact Euclidean silhouettes."""
    return _wh(spark, source_dir).derived("product_dbscan", lambda: density.scored_sweep(
        product_features(spark, source_dir), "product_id", segments.PRODUCT_SCALED))


def clustering_comparison(spark, source_dir):
    return segments.clustering_comparison(kmeans_sweep(spark, source_dir), gmm_sweep(spark, source_dir),
                                          dbscan_sweep(spark, source_dir))


# ---------------------------------------------------------------- decomposition and ensemble

def stl_decompose(spark, source_dir):
    """STL of the gap-filled daily revenue; checkpointed once, since several jobs reuse it."""
    checkpoint_dir(spark)
    return _memo(spark, source_dir, "stl", lambda: decomposition.stl_decompose(
        trends.daily_gap_fill(_daily(spark, source_dir))).checkpoint(eager=True))


def category_stl(spark, source_dir):
    """STL and seasonality strength of every category's daily revenue."""
    return decomposition.category_stl(category_daily_trends(spark, source_dir))


def stl_component_stats(spark, source_dir):
    return decomposition.stl_component_stats(stl_decompose(spark, source_dir))


def seasonality_strength(spark, source_dir):
    return decomposition.seasonality_strength(stl_decompose(spark, source_dir))


def _ensemble(spark, source_dir):
    return decomposition.ensemble(_daily(spark, source_dir), stl_decompose(spark, source_dir))


def ensemble_anomaly_report(spark, source_dir):
    return decomposition.ensemble_anomaly_report(_ensemble(spark, source_dir))


def anomaly_level_counts(spark, source_dir):
    return decomposition.anomaly_level_counts(_ensemble(spark, source_dir))


def top_anomalies(spark, source_dir):
    return decomposition.top_anomalies(_ensemble(spark, source_dir))


# ---------------------------------------------------------------- isolation forest

def iforest_score(spark, source_dir):
    checkpoint_dir(spark)
    return _memo(spark, source_dir, "iforest", lambda: isolation.iforest_score(
        iforest_features(spark, source_dir)).checkpoint(eager=True))


def iforest_top(spark, source_dir):
    return isolation.iforest_top(iforest_score(spark, source_dir))


def iforest_summary(spark, source_dir):
    return isolation.iforest_summary(iforest_score(spark, source_dir))


def anomaly_agreement(spark, source_dir):
    return isolation.anomaly_agreement(_ensemble(spark, source_dir), iforest_score(spark, source_dir))


# ---------------------------------------------------------------- forecasting

def _holdout_model(spark, source_dir):
    def build():
        feats = forecast_features(spark, source_dir)
        model = forecast.fit(feats.filter(~F.col("is_test")))
        return model, TreeEnsemble.from_gbt(model)
    return _memo(spark, source_dir, "gbt", build)


def forecast_holdout(spark, source_dir):
    model, _ = _holdout_model(spark, source_dir)
    return forecast.forecast_holdout(forecast_features(spark, source_dir), model)


def forecast_metrics(spark, source_dir):
    return forecast.forecast_metrics(forecast_holdout(spark, source_dir))


def forecast_recursive(spark, source_dir):
    checkpoint_dir(spark)
    _, trees = _holdout_model(spark, source_dir)
    return _memo(spark, source_dir, "recursive", lambda: forecast.recursive_forecast(
        _daily(spark, source_dir), trees).checkpoint(eager=True))


def forecast_summary(spark, source_dir):
    return forecast.forecast_summary(forecast_recursive(spark, source_dir))


def forecast_monthly(spark, source_dir):
    return forecast.forecast_monthly(forecast_recursive(spark, source_dir))


def rolling_origin_cv(spark, source_dir):
    return forecast.rolling_origin_cv(forecast_features(spark, source_dir))


def daily_outlook(spark, source_dir):
    """Dashboard feed: past days with anomaly flags, then the 365-day forecast with its interval."""
    def build():
        daily = _daily(spark, source_dir)
        actual = outlook.actual_days(daily, _wh(spark, source_dir).fact, ensemble_anomaly_report(spark, source_dir), iforest_score(spark, source_dir))
        return outlook.daily_outlook(actual, outlook.with_interval(forecast_recursive(spark, source_dir), outlook.backtest(daily).checkpoint()))
    return _wh(spark, source_dir).derived("daily_outlook", build)


def category_forecast(spark, source_dir):
    """One boosted-tree model over all category series, then a recursive forecast per category."""
    wh = _wh(spark, source_dir)
    series = trends.category_daily_totals(wh.fact, wh.dim("dim_product")).filter(
        F.col("category_id").isNotNull())
    keys = ["category_id"]
    feats = signals.forecast_features(series, keys)
    model = forecast.fit(feats.filter(~F.col("is_test")), keys)
    return forecast.recursive_forecast(series, TreeEnsemble.from_gbt(model), keys)


# ---------------------------------------------------------------- streaming

def streaming_daily_sales(spark, source_dir):
    """Stream the order lines and orders extracts through the incremental daily-sales job."""
    from shopgrid.streaming.daily_sales import DailySalesStream
    x = _x(spark, source_dir)
    root = warehouse.default_warehouse_dir(spark, source_dir) + "/stream-" + warehouse.new_run_id()
    customer_ids = x.customers.select("customer_id").unionByName(x.customer_updates.select("customer_id"))
    job = DailySalesStream(spark, root, star.resolvable_products(x), customer_ids, x.employees)
    job.run(f"{source_dir}/order_details.parquet", f"{source_dir}/store_orders.parquet")
    return job.result()


# ---------------------------------------------------------------- large-scale sketches and incremental load

def approx_monthly_customers(spark, source_dir):
    return approx.approx_monthly_customers(_wh(spark, source_dir).fact)


def approx_order_value_quantiles(spark, source_dir):
    return approx.approx_order_value_quantiles(_wh(spark, source_dir).fact)


def fact_incremental_load(spark, source_dir):
    """Load the fact in two runs: orders up to the median order id, then the rest."""
    x = _x(spark, source_dir)
    fact_dir = warehouse.default_warehouse_dir(spark, source_dir) + "/incremental-" + warehouse.new_run_id()
    cut = x.store_orders.agg(F.percentile_approx("order_id", 0.5)).first()[0]
    incremental.load_increment(spark, x, fact_dir, max_order_id=cut)
    incremental.load_increment(spark, x, fact_dir)
    return incremental.read_fact(spark, fact_dir)
