"""Sales marts that follow the incremental fact: a refresh reads only the lines loaded since the last one.

Each mart has one row per day, customer or product. Beside it lie its running
totals, exact sums that can be added to. An order is loaded once and whole, so
the totals of newly loaded lines add up with the old ones, distinct orders
included; only the keys that the new lines touch change.

Layout below a marts folder::

    <version>/totals_<mart>/    running totals
    <version>/<mart>/           the mart as reports read it
    CURRENT                     the published version, then the load runs that it covers

A refresh writes a new version and then replaces CURRENT, so readers see all
marts before or after a load, and keep the old ones if a refresh fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.plans import customers, products, sales, star
from shopgrid.plans.incremental import committed_runs, read_runs
from shopgrid.plans.warehouse import new_run_id
from shopgrid.session import read_text, write_text_atomic


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables whose names and places the marts show."""

    customers: DataFrame
    products: DataFrame
    categories: DataFrame
    suppliers: DataFrame

    @classmethod
    def merged(cls, x: star.Extracts) -> "Dimensions":
        return cls(star.merge_dim_customer(x), star.merge_dim_product(x), x.categories, x.suppliers)


@dataclass(frozen=True)
class Mart:
    key: str
    totals: Callable[[DataFrame], DataFrame]
    shown: Callable[[DataFrame, Dimensions], DataFrame]


MARTS = {
    "daily": Mart("full_date", sales.daily_totals, lambda totals, dims: sales.daily_mart(totals)),
    "customer": Mart("customer_id", sales.customer_totals, lambda totals, dims: customers.customer_mart(totals, dims.customers)),
    "product": Mart("product_id", products.product_totals,
                    lambda totals, dims: products.product_mart(totals, dims.products, dims.categories, dims.suppliers)),
}


def added(before: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Two sets of totals as one: sums add up, NULLs counting as nothing, and first and last dates widen."""
    how = {"first_order_date": F.min, "last_order_date": F.max}
    both = before.unionByName(new)
    return both.groupBy(key).agg(*[how.get(c, F.sum)(c).cast(before.schema[c].dataType).alias(c) for c in before.columns if c != key])


def _stored(totals: DataFrame) -> DataFrame:
    """Totals with room for later sums."""
    return totals.select(*[F.col(f.name).cast("decimal(38,2)").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
                           for f in totals.schema.fields])


def _current(spark: SparkSession, marts_dir: str) -> tuple[str | None, list[str]]:
    version, *runs = (read_text(spark, f"{marts_dir}/CURRENT") or "").split() or [None]
    return version, runs


def read_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """The published state of one mart."""
    version, _ = _current(spark, marts_dir)
    if version is None:
        raise FileNotFoundError(f"no published marts in {marts_dir}")
    return spark.read.parquet(f"{marts_dir}/{version}/{name}")


def refresh_marts(spark: SparkSession, fact_dir: str, marts_dir: str, dims: Dimensions) -> DataFrame:
    """Bring all marts up to date with the fact's committed runs, and report what changed.

    Returns (mart, rows_before, rows_added, rows_changed, rows_after). Changed
    names and places are taken over but not counted. Without new runs only
    those are renewed. A fact that was rebuilt no longer has the runs that the
    marts cover; they are then made anew.
    """
    version, covered = _current(spark, marts_dir)
    runs = committed_runs(spark, fact_dir)
    if not set(covered) <= set(runs):
        covered = []
    pending = [r for r in runs if r not in covered]
    lines = read_runs(spark, fact_dir, pending) if pending else None
    target = new_run_id()
    report = []
    for name, mart in MARTS.items():
        old = spark.read.parquet(f"{marts_dir}/{version}/totals_{name}") if version else None
        kept = old if covered else None
        new = _stored(mart.totals(lines)) if lines is not None else None
        totals = added(kept, new, mart.key) if kept is not None and new is not None else kept if new is None else new
        if totals is None:
            raise ValueError(f"no committed load in {fact_dir}")
        totals.write.mode("errorifexists").parquet(f"{marts_dir}/{target}/totals_{name}")
        totals = spark.read.parquet(f"{marts_dir}/{target}/totals_{name}")
        mart.shown(totals, dims).write.mode("errorifexists").parquet(f"{marts_dir}/{target}/{name}")
        report.append(_changes(name, mart.key, old if old is not None else totals.limit(0), totals))
    write_text_atomic(spark, f"{marts_dir}/CURRENT", "\n".join([target, *runs]) + "\n")
    return report[0].unionByName(report[1]).unionByName(report[2])


def _changes(name: str, key: str, before: DataFrame, after: DataFrame) -> DataFrame:
    values = [c for c in after.columns if c != key]
    row = lambda df, label: df.select(key, F.struct(*values).alias(label))
    both = row(before, "old").join(row(after, "new"), key, "full_outer")
    count = lambda case: F.count(F.when(case, 1))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(count(old).alias("rows_before"), count(new & ~old).alias("rows_added"),
                    count(new & old & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"), count(new).alias("rows_after")
                    ).select(F.lit(name).alias("mart"), "rows_before", "rows_added", "rows_changed", "rows_after")
