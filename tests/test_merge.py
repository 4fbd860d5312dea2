"""Type-1 dimension merge: stable keys, new keys above the old, idempotent re-runs."""

import datetime as dt

from shopgrid.operators.keys import dense_keys
from shopgrid.operators.merge import merge_dimension, one_row_per_key


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_keeps_keys_updates_and_adds(spark):
    old = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (5, 30, "c")], "k long, id long, name string")
    new = spark.createDataFrame([(20, "B"), (40, None), (10, "a")], "id long, name string")
    merged = merge_dimension(old, new, "id", "k", ["name"])
    got = {r.id: (r.k, r.name) for r in merged.collect()}
    assert got[10] == (1, "a") and got[20] == (2, "B") and got[30] == (5, "c")
    assert got[40] == (6, None)
    again = merge_dimension(merged, new, "id", "k", ["name"])
    assert _rows(again) == _rows(merged)


def test_merge_into_empty_numbers_by_id(spark):
    new = spark.createDataFrame([(7, "x"), (3, "y"), (9, "z")], "id long, name string")
    got = {r.id: r.k for r in merge_dimension(None, new, "id", "k", ["name"]).collect()}
    assert got == {3: 1, 7: 2, 9: 3}


def test_dense_keys_across_ranges(spark):
    ids = spark.range(0, 5000, 7).withColumnRenamed("id", "x")
    got = dense_keys(ids, "x", "key", start=100, ranges=6).orderBy("x").collect()
    assert [r.key for r in got] == list(range(101, 101 + len(got)))


def test_latest_update_wins(spark):
    rows = [(1, "old", dt.datetime(2025, 1, 1)), (1, "new", dt.datetime(2025, 3, 1)),
            (2, "only", dt.datetime(2025, 2, 1))]
    df = spark.createDataFrame(rows, "id long, city string, updated_at timestamp")
    got = {r.id: r.city for r in one_row_per_key(df, "id", ["city"], order_col="updated_at").collect()}
    assert got == {1: "new", 2: "only"}
