"""Loading raw files into tables: JSON exports, ';' CSV exports, Parquet order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import workspace
from lakeshelf.sources.files import append_csv
from lakeshelf.sources.tables import BOOK_COLUMNS, BOOK_SCHEMA, CUSTOMER_SCHEMA, ORDER_COLUMNS
from lakeshelf.tables.catalog import create_csv_table, create_schema, create_table_as, refresh
from lakeshelf.tables.versioned import SchemaMismatch, VersionedTable


def customers_table_from_json(spark: SparkSession, json_path: str) -> DataFrame:
    """CREATE TABLE AS SELECT over JSON-line files (a folder, glob or file), schema inferred.

    Inference sorts fields by name; the result is returned in the export's
    column order.
    """
    schema = create_schema(spark, workspace(spark, "customers_schema"))
    table = f"{schema}.customers"
    create_table_as(spark, table, f"SELECT * FROM json.`{json_path}`")
    return spark.table(table).select(*CUSTOMER_SCHEMA.fieldNames())


def books_csv_typed_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """A file-backed books table over ';' CSV files with a header, copied into a stored table."""
    schema = create_schema(spark, workspace(spark, "books_schema"))
    create_csv_table(spark, f"{schema}.books_csv", csv_dir, BOOK_SCHEMA)
    create_table_as(spark, f"{schema}.books", f"SELECT * FROM {schema}.books_csv")
    return spark.table(f"{schema}.books")


def books_csv_append_refresh(spark: SparkSession, csv_dir: str, new_rows: DataFrame) -> DataFrame:
    """Append rows as CSV files to a file-backed table's folder, then refresh its file list.

    A file-backed table caches its file listing, so a read right after the
    append may still show the old rows; the refresh makes them visible.
    """
    schema = create_schema(spark, workspace(spark, "books_schema"))
    table = f"{schema}.books_csv"
    create_csv_table(spark, table, csv_dir, BOOK_SCHEMA)
    spark.table(table).count()
    append_csv(new_rows.select(*BOOK_COLUMNS), csv_dir)
    refresh(spark, table)
    return spark.table(table)


def orders_table_writes(spark: SparkSession, orders_dir: str, new_orders_dir: str) -> DataFrame:
    """Create, replace and overwrite a versioned orders table, reject an extra column, then append.

    Versions: 0 create from ``orders_dir``; 1 replace (rows and schema);
    2 overwrite (rows only, schema kept); an overwrite adding a column is
    rejected and changes nothing; 3 append ``new_orders_dir``.
    """
    return write_orders(VersionedTable(spark, workspace(spark, "orders_table")), orders_dir, new_orders_dir).read()


def write_orders(table: VersionedTable, orders_dir: str, new_orders_dir: str) -> VersionedTable:
    spark = table.spark
    orders = spark.read.parquet(orders_dir).select(*ORDER_COLUMNS)
    table.create(orders, operation="CREATE TABLE AS SELECT")
    table.overwrite(orders, "CREATE OR REPLACE TABLE AS SELECT", keep_schema=False)
    table.overwrite(orders, "WRITE")
    before = table.latest_version()
    try:
        table.overwrite(orders.withColumn("ingested_at", F.current_timestamp()), "WRITE")
    except SchemaMismatch:
        pass
    if table.latest_version() != before:
        raise RuntimeError("an overwrite with an extra column was accepted")
    table.append(spark.read.parquet(new_orders_dir).select(*ORDER_COLUMNS))
    return table
