"""Fixed schemas of the raw shop extracts.

Columns are bound by position to these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "suppliers": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("hire_date", T.DateType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("cost", MONEY),
        T.StructField("price", MONEY),
    ]),
    "store_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]),
    "order_details": T.StructType([
        T.StructField("order_detail_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount", T.DecimalType(4, 2)),
        T.StructField("revenue", T.DecimalType(14, 2)),
    ]),
}

CUSTOMER_UPDATES_SCHEMA = T.StructType(
    list(EXTRACT_SCHEMAS["customers"].fields)
    + [T.StructField("updated_at", T.TimestampNTZType())]
)

ALL_SCHEMAS = dict(EXTRACT_SCHEMAS, customer_updates=CUSTOMER_UPDATES_SCHEMA)

# The seven extracts of a staging load, in load order.
STAGING_TABLES = ["categories", "suppliers", "employees", "customers", "products",
                  "store_orders", "order_details"]
