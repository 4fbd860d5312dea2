"""Money and ratio expressions.

Money stays DECIMAL through every sum, so totals do not depend on the order in
which partitions are added; it becomes DOUBLE only in report output. Ratios
are rounded through DECIMAL(28,8) so that half-way cases round the same way on
every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_total(col: str | Column) -> Column:
    """Sum of a DECIMAL money column (NULLs ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c)


def money_out(col: str | Column) -> Column:
    """A DECIMAL money value rounded to cents and shown as DOUBLE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.nullif(d.cast("double"), F.lit(0.0)))


def round_ratio(value: Column, digits: int = 2) -> Column:
    """Round a DOUBLE ratio half-up on its decimal form."""
    return F.round(value.cast("decimal(28,8)"), digits).cast("double")


def ratio2(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den × scale rounded to 2 decimals, NULL when den is 0 or NULL."""
    return round_ratio(safe_div(num, den) * F.lit(scale))


def count_int(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint")
