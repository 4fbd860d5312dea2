"""Partitioning for grouped maps whose groups are small in rows but heavy in compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by the group keys into an explicit number of partitions.

    Adaptive execution merges small shuffle partitions by their bytes, which
    would put every series of a small panel into one Python task even though
    each series takes seconds of model work. An explicit partition count is
    kept as asked, and a following groupBy on the same keys reuses this
    partitioning instead of shuffling again.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys)
