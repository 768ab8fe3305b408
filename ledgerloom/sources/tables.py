"""Reading the retail tables and writing layer tables as Parquet.

Tables live as Parquet under a folder, one ``<name>.parquet`` per table.
Readers never touch rows on the driver: they return lazy DataFrames so the
projections and filters of later steps reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources import paths

MONEY = T.DecimalType(12, 2)

#: The eleven columns of a landed order row, in table order.
RAW_ORDER_COLUMNS = [
    "order_id", "order_ts", "customer_id", "product_id", "store_id", "quantity",
    "unit_price", "updated_ts", "discount_code", "source_file", "landed_at",
]

#: The eight order columns shared by every order-shaped table.
ORDER_COLUMNS = [
    "order_id", "order_ts", "customer_id", "product_id", "store_id", "quantity",
    "unit_price", "updated_ts",
]

RAW_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_ts", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("updated_ts", T.StringType()),
    T.StructField("discount_code", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return paths.exists(spark, table_path(tables_dir, name))


def table_stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path a file stream source can watch for one stored table.

    File stream sources take folders or glob patterns.  A table stored as a
    folder of part files is watched as that folder; a table stored as one
    file is watched through a pattern matching exactly that file name.
    """
    path = table_path(tables_dir, name)
    if paths.is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def write_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path``; a rerun leaves an identical table."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append rows to the table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)
    return path


def with_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, Column]) -> DataFrame:
    """``df`` with all columns of ``schema`` in its order; those that ``df`` lacks take their default, or null."""
    missing = {f.name: defaults.get(f.name, F.lit(None)) for f in schema if f.name not in df.columns}
    return df.withColumns(missing).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
