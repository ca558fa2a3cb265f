"""Version jobs on versioned tables: update, delete, time travel, restore, history,
compaction, clustering and expiry."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import SECONDS_PER_DAY
from lakeshelf.session import workspace
from lakeshelf.sources.tables import BOOK_SCHEMA, book_catalog, book_orders
from lakeshelf.tables.versioned import VersionedTable

# Clustered files hold about this many bytes.
CLUSTER_FILE_BYTES = 128 * 1024 * 1024


def author_price_bump(table: VersionedTable) -> int:
    """UPDATE: add 100 to the price of books whose author starts with 'A' (case-sensitive)."""
    return table.update(F.col("author").startswith("A"), {"price": F.col("price") + F.lit(100)})


def catalog_version_story(spark: SparkSession, tables_dir: str, upto: int = 5) -> VersionedTable:
    """Build a versioned catalog: v0 create, v1 insert, v2 update, v3 delete all,
    v4 restore v2, v5 compact and cluster on book_id (stopping after ``upto``)."""
    table = VersionedTable(spark, workspace(spark, "catalog_versions"))
    steps = [
        lambda: table.create(BOOK_SCHEMA),
        lambda: table.append(book_catalog(spark, tables_dir)),
        lambda: author_price_bump(table),
        lambda: table.delete(F.lit(True)),
        lambda: table.restore(2),
        lambda: table.compact(CLUSTER_FILE_BYTES, cluster_by=["book_id"]),
    ]
    for step in steps[:upto + 1]:
        step()
    return table


def catalog_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add 100 to prices of books by authors starting with 'A', as a new version."""
    table = catalog_version_story(spark, tables_dir, upto=2)
    return table.read()


def read_as_of_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as of version 1, read while the current version is 5."""
    return catalog_version_story(spark, tables_dir).read(1)


def restore_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog after restoring version 2 over the emptied version 3."""
    return catalog_version_story(spark, tables_dir, upto=4).read()


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version of the catalog story: version, operation, written_at, rows_written."""
    table = catalog_version_story(spark, tables_dir)
    return table.history().select("version", "operation", "written_at", "rows_written")


def expire_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expire with zero retention after the story: the removed data files."""
    table = catalog_version_story(spark, tables_dir)
    return table.expire(0, allow_short_retention=True).where("removed").select("path")


def orders_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    table = VersionedTable(spark, workspace(spark, "orders_versions"))
    table.create(book_orders(spark, tables_dir))
    return table


def orders_delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete orders with quantity = 0 from the versioned orders table, as a new version."""
    table = orders_table(spark, tables_dir)
    table.delete(F.col("quantity") == 0)
    return table.read()


def cluster_orders_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the orders table clustered on customer_id (one key range per file).

    order_id and order_timestamp break ties inside one customer, so the range
    partitioner can split a customer holding many orders across files.
    """
    table = orders_table(spark, tables_dir)
    table.compact(CLUSTER_FILE_BYTES, cluster_by=["customer_id"],
                  tie_breakers=["order_id", "order_timestamp"])
    return table.read()


def orders_two_key_clustering(spark: SparkSession, tables_dir: str, n_files: int = 64) -> DataFrame:
    """How many files a lookup of one customer, or of one day, reads after clustering on both.

    A file is read unless its smallest and largest values show that it can't
    hold what is looked for.  Lookups and files are compared by rank: the files
    that start at or before a value, less those that end before it.
    """
    table = orders_table(spark, tables_dir)
    table.cluster_on_two("customer_id", "order_timestamp", n_files)
    day = F.floor(F.col("order_timestamp") / SECONDS_PER_DAY)
    ranges = table.file_ranges(["customer_id", "order_timestamp"]).select(
        "min_customer_id", "max_customer_id", *[F.floor(F.col(f"{end}_order_timestamp") / SECONDS_PER_DAY).alias(f"{end}_day")
                                                for end in ("min", "max")])
    total = table.detail().first().num_files
    rows = table.read()
    by_customer = _files_read(rows.groupBy(F.col("customer_id").alias("value")).agg(F.count("*").alias("rows")), ranges, "customer_id")
    by_day = _files_read(rows.groupBy(day.alias("value")).agg(F.count("*").alias("rows")), ranges, "day")
    return (by_customer.select(F.lit("customer_id").alias("lookup_key"), F.col("value").alias("lookup_value"), "rows", "files_read")
            .unionByName(by_day.select(F.lit("order_day").alias("lookup_key"),
                                       F.date_from_unix_date(F.col("value").cast("int")).cast("string").alias("lookup_value"),
                                       "rows", "files_read"))
            .withColumn("files_total", F.lit(total).cast("long")))


def _files_read(lookups: DataFrame, ranges: DataFrame, column: str) -> DataFrame:
    """Lookups (value, rows) with the number of files whose range holds the value.

    The driver holds two values for each file, as any planner that skips files does.
    """
    edges = ranges.where(F.col(f"min_{column}").isNotNull()).select(f"min_{column}", f"max_{column}").collect()
    starts, ends = (np.array(sorted(e[i] for e in edges)) for i in (0, 1))

    @F.pandas_udf("long")
    def holding(values: pd.Series) -> pd.Series:
        looked_for = np.array(values.tolist(), dtype=starts.dtype if starts.dtype.kind != "U" else None)
        return pd.Series(np.searchsorted(starts, looked_for, side="right") - np.searchsorted(ends, looked_for))
    return lookups.where("value IS NOT NULL").select("value", "rows", holding("value").alias("files_read"))


def compact(table: VersionedTable, target_file_bytes: int) -> DataFrame:
    """OPTIMIZE: rewrite the current version in about size/target files; returns its rows."""
    table.compact(target_file_bytes)
    return table.read()


CATALOG_ROWS_SQL = "SELECT book_id, title, author, category, price FROM book_catalog"

CATALOG_AFTER_PRICE_BUMP_SQL = """
SELECT book_id, title, author, category,
       CASE WHEN author LIKE 'A%' THEN price + 100 ELSE price END AS price
FROM book_catalog
"""

ORDERS_WITHOUT_EMPTY_SQL = "SELECT * FROM book_orders WHERE NOT coalesce(quantity = 0, false)"

ORDER_ROWS_SQL = "SELECT * FROM book_orders"
