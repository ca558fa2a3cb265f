"""Readers for the bookstore tables and their column types.

Each table is one Parquet dataset under a data folder.  Readers are lazy:
column pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_TYPE = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("subtotal", T.LongType()),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("books", T.ArrayType(LINE_TYPE)),
])

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("profile", T.StringType()),
    T.StructField("updated", T.StringType()),
])

BOOK_SCHEMA = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

BOOK_COLUMNS = [f.name for f in BOOK_SCHEMA.fields]

BOOK_CHANGE_SCHEMA = T.StructType(BOOK_SCHEMA.fields + [
    T.StructField("row_status", T.StringType()),
    T.StructField("row_time", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def book_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records with their landing file: the five order columns plus source_file."""
    return read_table(spark, tables_dir, "book_orders")


def customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_accounts")


def customer_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_updates")


def book_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_catalog")


def catalog_update_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_update_lines")


def book_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_changes")
