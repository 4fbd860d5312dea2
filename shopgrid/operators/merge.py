"""Type-1 dimension merge with stable surrogate keys.

Plain parquet has no MERGE; the merge is a full outer join of the existing
dimension with the incoming rows on the natural key:
- ids in both keep their key and take the incoming attributes (no history),
- ids only in the existing dimension stay unchanged,
- new ids get keys above every existing key, in id order.
Running the merge again with the same input returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrid.operators.keys import dense_keys


def one_row_per_key(df: DataFrame, id_col: str, attrs: list[str],
                    order_col: str | None = None) -> DataFrame:
    """Keep one whole row per id: the latest by order_col, else the largest row.

    A hash aggregate with map-side combine; no sort of the whole input.
    """
    fields = ([order_col] if order_col else []) + attrs
    picked = df.groupBy(id_col).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_row"))
    return picked.select(id_col, *[F.col(f"_row.{c}").alias(c) for c in attrs])


def merge_dimension(existing: DataFrame | None, incoming: DataFrame, id_col: str,
                    key_col: str, attrs: list[str]) -> DataFrame:
    """Merge incoming (one row per id) into existing; returns the new dimension."""
    cols = [key_col, id_col, *attrs]
    incoming = incoming.select(id_col, *attrs)
    if existing is None:
        return dense_keys(incoming, id_col, key_col, start=0).select(*cols)
    existing = existing.select(*cols)
    top = existing.agg(F.max(key_col)).first()[0] or 0
    old = existing.alias("o")
    new = incoming.alias("n")
    joined = old.join(new, F.col(f"o.{id_col}") == F.col(f"n.{id_col}"), "full_outer")
    in_new = F.col(f"n.{id_col}").isNotNull()
    kept = joined.filter(F.col(f"o.{id_col}").isNotNull()).select(
        F.col(f"o.{key_col}").alias(key_col),
        F.col(f"o.{id_col}").alias(id_col),
        *[F.when(in_new, F.col(f"n.{a}")).otherwise(F.col(f"o.{a}")).alias(a) for a in attrs],
    )
    fresh = joined.filter(F.col(f"o.{id_col}").isNull()).select(
        F.col(f"n.{id_col}").alias(id_col), *[F.col(f"n.{a}").alias(a) for a in attrs])
    fresh = dense_keys(fresh, id_col, key_col, start=int(top)).select(*cols)
    return kept.unionByName(fresh)
