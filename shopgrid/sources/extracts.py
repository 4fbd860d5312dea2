"""Read raw extracts with their fixed schemas.

Parquet and CSV extracts are both bound to the declared schema by column
position. Values are cast with ANSI semantics, so a value that cannot be read
as its declared type fails the read instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgrid.session import path_exists
from shopgrid.sources.schemas import ALL_SCHEMAS


class MissingExtract(FileNotFoundError):
    """An extract that a load needs is not there."""


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def _bind(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"extract {name}: {len(df.columns)} columns, "
                         f"schema has {len(schema.fields)}")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        col = F.col(f"`{src}`")
        if isinstance(field.dataType, T.StringType):
            # an empty text field is a missing value
            col = F.nullif(col.cast("string"), F.lit(""))
        else:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, source_dir: str, name: str,
                 fmt: str = "parquet") -> DataFrame:
    """One raw extract as a DataFrame with its declared schema."""
    schema = ALL_SCHEMAS[name]
    path = extract_path(source_dir, name, fmt)
    if not path_exists(spark, path):
        raise MissingExtract(path)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("mode", "FAILFAST")
               .option("enforceSchema", True)
               .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
               .csv(path))
    else:
        raw = spark.read.parquet(path)
    return _bind(raw, schema, name)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Extract as stored, with its schema checked by name (fast path for parquet)."""
    schema = ALL_SCHEMAS[name]
    path = extract_path(source_dir, name)
    if not path_exists(spark, path):
        raise MissingExtract(path)
    df = spark.read.parquet(path)
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
