"""Raw extracts to the star schema: dimensions, calendar and the sales fact.

Everything here is a lazy DataFrame; `warehouse.py` writes the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.operators.merge import merge_dimension, one_row_per_key
from shopgrid.sources.extracts import read_raw

DIM_ATTRS = {
    "dim_category": ("category_id", "category_key", ["category_name"]),
    "dim_supplier": ("supplier_id", "supplier_key", ["supplier_name", "country", "city"]),
    "dim_employee": ("employee_id", "employee_key",
                     ["first_name", "last_name", "department", "hire_date"]),
    "dim_customer": ("customer_id", "customer_key",
                     ["first_name", "last_name", "email", "gender", "date_of_birth",
                      "country", "city", "registration_date"]),
    "dim_product": ("product_id", "product_key",
                    ["product_name", "category_id", "supplier_id", "cost", "price"]),
}

FACT_COLUMNS = ["order_detail_id", "order_id", "order_date", "customer_id", "product_id",
                "employee_id", "quantity", "unit_price", "discount", "revenue", "cost",
                "profit", "order_status"]

LINE_COLUMNS = ["order_detail_id", "order_id", "product_id", "quantity", "unit_price", "discount", "revenue"]

DATE_COLUMNS = ["date_key", "full_date", "day_number", "month_number", "month_name",
                "quarter_number", "year_number", "day_of_week_number", "day_of_week_name"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a table in which few rows are repeated.

    Rows are dealt out before they are compared. A distinct on its own first
    gathers nearly all rows of a file split in a task's memory, finds hardly
    any copies there, and spills when the split is large.
    """
    return df.repartition(*df.columns).dropDuplicates()


@dataclass
class Extracts:
    """The raw tables of one load."""

    categories: DataFrame
    suppliers: DataFrame
    employees: DataFrame
    customers: DataFrame
    products: DataFrame
    store_orders: DataFrame
    order_details: DataFrame
    customer_updates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Extracts":
        names = ["categories", "suppliers", "employees", "customers", "products",
                 "store_orders", "order_details", "customer_updates"]
        return cls(**{n: read_raw(spark, source_dir, n) for n in names})

    def orders(self) -> DataFrame:
        """Orders with repeated copies removed.

        Copies are equal in all columns. Comparing whole rows keeps the shuffle
        of a later join on order_id apart, so that adaptive execution can split
        an order that has very many lines.
        """
        return distinct_rows(self.store_orders)

    def lines(self) -> DataFrame:
        """Order lines with identical repeated rows removed.

        The distinct shuffles on the whole row, so the lines of one very large
        order still spread over many tasks; the later join with the orders is
        a planned shuffle join, whose oversized partitions adaptive execution
        splits.
        """
        return distinct_rows(self.order_details)


# ---------------------------------------------------------------- dimensions

def _dim(existing: DataFrame | None, incoming: DataFrame, name: str) -> DataFrame:
    id_col, key_col, attrs = DIM_ATTRS[name]
    rows = one_row_per_key(incoming, id_col, attrs)
    return merge_dimension(existing, rows, id_col, key_col, attrs)


def merge_dim_category(x: Extracts, existing: DataFrame | None = None) -> DataFrame:
    return _dim(existing, x.categories, "dim_category")


def merge_dim_supplier(x: Extracts, existing: DataFrame | None = None) -> DataFrame:
    return _dim(existing, x.suppliers, "dim_supplier")


def merge_dim_employee(x: Extracts, existing: DataFrame | None = None) -> DataFrame:
    return _dim(existing, x.employees, "dim_employee")


def merge_dim_customer(x: Extracts, existing: DataFrame | None = None) -> DataFrame:
    """Customers first, then the later updates on top (latest updated_at wins)."""
    id_col, key_col, attrs = DIM_ATTRS["dim_customer"]
    base = merge_dimension(existing, one_row_per_key(x.customers, id_col, attrs),
                           id_col, key_col, attrs)
    latest = one_row_per_key(x.customer_updates, id_col, attrs, order_col="updated_at")
    return merge_dimension(base, latest, id_col, key_col, attrs)


def resolvable_products(x: Extracts) -> DataFrame:
    """Products whose category and supplier both exist."""
    cats = x.categories.select("category_id")
    sups = x.suppliers.select("supplier_id")
    return (x.products
            .join(cats, "category_id", "left_semi")
            .join(sups, "supplier_id", "left_semi"))


def merge_dim_product(x: Extracts, existing: DataFrame | None = None) -> DataFrame:
    return _dim(existing, resolvable_products(x), "dim_product")


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes of a DataFrame with one column full_date."""
    d = F.col("full_date")
    return dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        (F.weekday(d) + 1).alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
    )


def load_dim_date(x: Extracts, existing: DataFrame | None = None) -> DataFrame:
    """Distinct order dates as calendar rows; existing dates are left as they are."""
    dates = (x.store_orders.filter(F.col("order_date").isNotNull())
             .select(F.to_date("order_date").alias("full_date")).distinct())
    new_rows = calendar_rows(dates)
    if existing is None:
        return new_rows
    existing = existing.select(*DATE_COLUMNS)
    return existing.unionByName(new_rows.join(existing.select("date_key"), "date_key", "left_anti")
                                .select(*DATE_COLUMNS))


# ---------------------------------------------------------------- fact

def _marked(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Adds known_<id_col>: whether the id occurs among ids (null if not)."""
    return df.join(ids.select(id_col).distinct().withColumn(f"known_{id_col}", F.lit(True)), id_col, "left")


def _reasons(**cases: Column) -> Column:
    return F.array_compact(F.array(*[F.when(case, F.lit(name)) for name, case in cases.items()]))


def judged_lines(x: Extracts) -> DataFrame:
    """Every distinct order line with what its order and product add, and the reasons that keep it out of the fact.

    One pass of left joins serves both the fact (no reasons) and the quarantine
    table (some). Adaptive execution broadcasts the products while their
    measured size allows it, and splits the shuffle partitions of products and
    orders with very many lines otherwise.
    """
    customer_ids = x.customers.select("customer_id").unionByName(x.customer_updates.select("customer_id"))
    orders = _marked(_marked(x.orders(), customer_ids, "customer_id"), x.employees, "employee_id").select(
        "order_id", "customer_id", "employee_id", F.to_date("order_date").alias("order_date"), F.col("status").alias("order_status"),
        _reasons(no_order_date=F.col("order_date").isNull(), unknown_customer=F.col("known_customer_id").isNull(),
                 unknown_employee=F.col("known_employee_id").isNull()).alias("order_reasons"))
    products = _marked(_marked(x.products, x.categories, "category_id"), x.suppliers, "supplier_id").select(
        "product_id", F.col("cost").alias("unit_cost"),
        _reasons(unknown_category=F.col("known_category_id").isNull(), unknown_supplier=F.col("known_supplier_id").isNull()).alias("product_reasons"))
    reasons = F.concat(F.coalesce("order_reasons", F.array(F.lit("unknown_order"))), F.coalesce("product_reasons", F.array(F.lit("unknown_product"))))
    return (x.lines().join(products, "product_id", "left").join(orders, "order_id", "left")
            .withColumn("reasons", reasons).drop("order_reasons", "product_reasons"))


def fact_lines(judged: DataFrame) -> DataFrame:
    """The judged lines without an objection, as rows of the sales fact."""
    cost = (F.col("quantity") * F.col("unit_cost")).cast("decimal(18,2)")
    return judged.filter(F.size("reasons") == 0).select(
        "order_detail_id", "order_id", "order_date", "customer_id", "product_id", "employee_id",
        "quantity", "unit_price", "discount", "revenue",
        cost.alias("cost"),
        (F.col("revenue") - cost).cast("decimal(18,2)").alias("profit"),
        "order_status",
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The lines that the fact leaves out, as they were sent, with all reasons."""
    return judged.filter(F.size("reasons") > 0).select(*LINE_COLUMNS, "reasons")


def build_fact_sales(x: Extracts) -> DataFrame:
    """Sales fact at order-line grain; lines without a valid order or product are dropped."""
    return fact_lines(judged_lines(x))
