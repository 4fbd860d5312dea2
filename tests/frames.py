"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["categories", "suppliers", "employees", "customers", "products", "store_orders",
              "order_details", "customer_updates"]


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9,
            abs_: float = 1e-6) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    got_cols = spark_df.columns
    rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    problems = []
    if got_cols != want_cols:
        problems.append(f"columns {got_cols} != {want_cols}")
        return problems
    if len(rows) != len(want):
        problems.append(f"row count {len(rows)} != {len(want)}")
    if not ordered:
        rows = sorted(rows, key=_key)
        want = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(rows, want)):
        for c, x, y in zip(got_cols, a, b):
            if not _close(x, y, rel, abs_):
                problems.append(f"row {i} col {c}: {x!r} != {y!r}")
                break
        if len(problems) > 5:
            break
    return problems
