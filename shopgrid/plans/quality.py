"""Data quality checks over the raw extracts and the sales fact.

Value checks on the order lines fold into one aggregate pass; key checks are
anti-joins against the (small) dimension keys. A NULL operand never counts as
a value violation; a NULL foreign key does count as an orphan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrid.plans.star import Extracts
from shopgrid.plans.star_sql import with_star

AUDITED_COLUMNS = ["order_id", "order_detail_id", "order_date", "customer_id", "product_id",
                   "employee_id", "quantity", "revenue", "cost", "profit"]

CHECKS = ["invalid_quantity", "invalid_price", "invalid_discount", "invalid_revenue",
          "revenue_formula", "profit_formula", "duplicate_details", "products_no_category",
          "products_no_supplier", "orphan_order", "orphan_product", "orphan_customer",
          "orphan_employee", "orphan_date"]


def _long(row_df: DataFrame, names: list[str], name_col: str, value_col: str,
          ids: list[str] | None = None) -> DataFrame:
    """One-row wide aggregate to (name, value) rows."""
    return row_df.unpivot(ids or [], names, name_col, value_col)


def dq_null_audit(fact: DataFrame) -> DataFrame:
    wide = fact.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in AUDITED_COLUMNS])
    long = _long(wide, AUDITED_COLUMNS, "column_name", "null_rows", ids=["_total"]).select(
        "column_name", F.col("_total").cast("bigint").alias("total_rows"),
        F.col("null_rows").cast("bigint"))
    return long


def dq_duplicate_details(order_details: DataFrame) -> DataFrame:
    return (order_details.groupBy("order_detail_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select("order_detail_id", F.col("occurrences").cast("bigint")))


def _orphans(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    """Rows whose col is NULL or not among keys."""
    return df.join(keys.select(col), col, "left_anti")


def dq_report(x: Extracts, fact: DataFrame) -> DataFrame:
    lines = x.lines()
    orders = x.orders()
    products = x.products.dropDuplicates()
    expected = F.round(F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount")), 2)
    values = lines.agg(
        F.count_if(F.col("quantity") <= 0).alias("invalid_quantity"),
        F.count_if(F.col("unit_price") < 0).alias("invalid_price"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("invalid_discount"),
        F.count_if(F.col("revenue") < 0).alias("invalid_revenue"),
        F.count_if(F.abs(F.col("revenue") - expected) > F.lit(0.01)).alias("revenue_formula"),
    )
    profit = fact.agg(F.count_if(
        F.abs(F.col("profit") - (F.col("revenue") - F.col("cost"))) > F.lit(0.01)).alias("profit_formula"))
    dup = (lines.groupBy("order_detail_id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if(F.col("n") > 1).alias("duplicate_details")))
    customer_ids = x.customers.select("customer_id").unionByName(x.customer_updates.select("customer_id"))
    counts = {
        "products_no_category": _orphans(products, "category_id", x.categories),
        "products_no_supplier": _orphans(products, "supplier_id", x.suppliers),
        "orphan_order": lines.join(orders.select("order_id"), "order_id", "left_anti"),
        "orphan_product": _orphans(lines, "product_id", x.products),
        "orphan_customer": _orphans(orders, "customer_id", customer_ids),
        "orphan_employee": _orphans(orders, "employee_id", x.employees),
        "orphan_date": orders.filter(F.col("order_date").isNull()),
    }
    parts = [_long(values, CHECKS[:5], "check", "violations"),
             _long(profit, ["profit_formula"], "check", "violations"),
             _long(dup, ["duplicate_details"], "check", "violations")]
    parts += [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
              for name, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("violations").cast("bigint"))


DQ_NULL_AUDIT_SQL = with_star(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM fact"
    for c in AUDITED_COLUMNS))

DQ_DUPLICATE_DETAILS_SQL = """
SELECT order_detail_id, CAST(count(*) AS BIGINT) AS occurrences FROM order_details
GROUP BY order_detail_id HAVING count(*) > 1"""

DQ_REPORT_SQL = with_star("""
SELECT 'invalid_quantity' AS "check", CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS violations FROM od
UNION ALL SELECT 'invalid_price', count(*) FILTER (WHERE unit_price < 0) FROM od
UNION ALL SELECT 'invalid_discount', count(*) FILTER (WHERE discount < 0 OR discount > 1) FROM od
UNION ALL SELECT 'invalid_revenue', count(*) FILTER (WHERE revenue < 0) FROM od
UNION ALL SELECT 'revenue_formula', count(*) FILTER (
    WHERE abs(revenue - round(quantity * unit_price * (1 - discount), 2)) > 0.01) FROM od
UNION ALL SELECT 'profit_formula', count(*) FILTER (WHERE abs(profit - (revenue - cost)) > 0.01) FROM fact
UNION ALL SELECT 'duplicate_details', count(*) FROM (
    SELECT order_detail_id FROM od GROUP BY order_detail_id HAVING count(*) > 1)
UNION ALL SELECT 'products_no_category', count(*) FROM (SELECT DISTINCT * FROM products) p
    WHERE p.category_id IS NULL OR p.category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'products_no_supplier', count(*) FROM (SELECT DISTINCT * FROM products) p
    WHERE p.supplier_id IS NULL OR p.supplier_id NOT IN (SELECT supplier_id FROM suppliers)
UNION ALL SELECT 'orphan_order', count(*) FROM od
    WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM so)
UNION ALL SELECT 'orphan_product', count(*) FROM od
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'orphan_customer', count(*) FROM so
    WHERE customer_id IS NULL OR customer_id NOT IN (
        SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_updates)
UNION ALL SELECT 'orphan_employee', count(*) FROM so
    WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employees)
UNION ALL SELECT 'orphan_date', count(*) FROM so WHERE order_date IS NULL""")
