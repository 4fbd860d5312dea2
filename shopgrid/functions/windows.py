"""Row-counted windows over one or many daily series.

Every helper takes the series key columns; windows are partitioned by them and
ordered by date, so a panel of thousands of series runs as one distributed
job. With no keys the whole table is one series (the company-wide daily
series, a few thousand rows after aggregation).

An n-row window is the current row and the n−1 rows before it. `full` windows
are NULL unless they hold n non-NULL values; `min_count` relaxes that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "full_date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def whole_series(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def frame(keys: Sequence[str], start: int, end: int, order: str = "full_date") -> WindowSpec:
    return series_window(keys, order).rowsBetween(start, end)


def rolling(agg, col: str | Column, n: int, keys: Sequence[str], min_count: int | None = None,
            end: int = 0) -> Column:
    """agg over the n rows ending at `end` (0 = current row, -1 = the row before)."""
    c = F.col(col) if isinstance(col, str) else col
    w = frame(keys, end - (n - 1), end)
    need = n if min_count is None else min_count
    return F.when(F.count(c).over(w) >= need, agg(c).over(w))


def rolling_mean(col, n, keys, min_count=None, end=0) -> Column:
    return rolling(F.avg, col, n, keys, min_count, end)


def rolling_std(col, n, keys, min_count=None) -> Column:
    return rolling(F.stddev_samp, col, n, keys, min_count)


def rolling_median(col, n, keys, min_count=None) -> Column:
    return rolling(lambda c: F.percentile(c, 0.5), col, n, keys, min_count)


def lag_rows(col: str, k: int, keys: Sequence[str]) -> Column:
    return F.lag(col, k).over(series_window(keys))


def pct_change(col: str, k: int, keys: Sequence[str], scale: float = 100.0) -> Column:
    """(x / x k rows earlier − 1) × scale; NULL when the earlier value is 0 or missing."""
    prev = lag_rows(col, k, keys)
    ratio = F.try_divide(F.col(col).cast("double"), F.nullif(prev.cast("double"), F.lit(0.0)))
    return (ratio - 1) * F.lit(scale)


def running_sum(col: str, keys: Sequence[str]) -> Column:
    return F.sum(col).over(frame(keys, Window.unboundedPreceding, 0))


def row_position(keys: Sequence[str]) -> Column:
    """0-based row position within the series."""
    return (F.row_number().over(series_window(keys)) - 1).cast("int")
