"""Working tables and connected components shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.session import job_dir, ship_package

#: Edges that a task reduces to a forest at a time.
FOREST_EDGES = 1_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a frame as parquet below the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs its own tasks, not the steps before.
    """
    spark = df.sparkSession
    path = job_dir(spark, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare(spark: SparkSession) -> None:
    """Give the session's Python workers this package."""
    ship_package(spark)


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document's id falls into the fold that learning leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def star_forest(table: pa.Table) -> pa.Table:
    """The edges (a, b) reduced to one from each node to the smallest one that it reaches through them."""
    ends = [table.column(c).combine_chunks() for c in ("a", "b")]
    nodes = pa.concat_arrays(ends).unique()
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = (pc.index_in(end, nodes).to_numpy() for end in ends)
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"a": nodes.take(pa.array(linked)), "b": nodes.take(pa.array(root[linked]))})


def _star_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= FOREST_EDGES:
            yield from star_forest(pa.Table.from_batches(held)).to_batches()
            held = []
    if held:
        yield from star_forest(pa.Table.from_batches(held)).to_batches()


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node that has a smaller one has only this one, which has none itself."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return nodes.agg(F.count(F.when((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)), 1))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b); root is the smallest node.

    Each task first reduces the edges it reads to a forest, which needs no
    shuffle and leaves little to do. Large-star and small-star steps then join
    the tasks' trees, which takes a number of rounds logarithmic in the longest
    path. A node's neighbours are never gathered: each step is an aggregate and
    a join, which adaptive execution can split for a node with very many links.
    """
    prepare(edges.sparkSession)
    edges = saved(edges.select("a", "b").where("a <> b"), "edges")
    while True:
        edges = saved(edges.mapInArrow(_star_forests, edges.schema), "forest")
        if _only_stars(edges):
            break
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = saved(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(low).distinct(), "edges")
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
