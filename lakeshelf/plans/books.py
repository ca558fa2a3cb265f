"""Book change feed: current books, their history, author counts and the sales view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import epoch_to_timestamp
from lakeshelf.operators.as_of import as_of_join
from lakeshelf.operators.cdc import apply_changes, change_history, changes_by_time
from lakeshelf.operators.differences import keyed_changes
from lakeshelf.sources.tables import book_changes, book_orders
from lakeshelf.tables.versioned import VersionedTable

BOOK_PAYLOAD = ["title", "author", "category", "price"]


def current_books(changes: DataFrame) -> DataFrame:
    """The live catalog after a change feed: latest change per book by row_time, deletes removed."""
    return apply_changes(changes, "book_id", "row_time", "row_status", BOOK_PAYLOAD)


def books_silver_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole change feed in batch: one row per live book."""
    return current_books(book_changes(spark, tables_dir))


# Winner per book: greatest row_time, then a DELETE, then the greatest payload, NULL lowest.
CURRENT_BOOKS_SQL = """
SELECT book_id, title, author, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_time DESC,
            (row_status = 'DELETE') DESC, title DESC NULLS LAST, author DESC NULLS LAST,
            category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM book_changes WHERE book_id IS NOT NULL AND row_time IS NOT NULL)
WHERE rn = 1 AND row_status IS DISTINCT FROM 'DELETE'
"""


def book_price_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history of each book's values: one row per period a version was current."""
    return change_history(book_changes(spark, tables_dir), "book_id", "row_time",
                          "row_status", BOOK_PAYLOAD)


BOOK_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT book_id, title, author, category, price, row_status, row_time
  FROM book_changes WHERE book_id IS NOT NULL AND row_time IS NOT NULL),
w AS (
  SELECT *, row_number() OVER (PARTITION BY book_id, row_time ORDER BY
            (row_status = 'DELETE') DESC, title DESC NULLS LAST, author DESC NULLS LAST,
            category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM d),
v AS (
  SELECT *, lead(row_time) OVER (PARTITION BY book_id ORDER BY row_time) AS valid_to
  FROM w WHERE rn = 1)
SELECT book_id, title, author, category, price, row_time AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v WHERE row_status IS DISTINCT FROM 'DELETE'
"""


def lines_with_books_as_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order line with the title, author, category and price its book had when it was ordered.

    A change counts from its own time, however late it lands.  Lines whose book
    was unknown, not yet listed or deleted at that time stay, without values.
    """
    lines = orders.select("order_id", "customer_id", epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
                          F.inline("books"))
    versions = changes_by_time(changes, "book_id", "row_time", "row_status", BOOK_PAYLOAD).select(
        "book_id", F.col("row_time").alias("order_timestamp"), "is_delete", *BOOK_PAYLOAD)
    found = as_of_join(lines, versions, "book_id", "order_timestamp", "version")
    listed = F.when(~F.col("version.is_delete"), F.col("version"))
    return found.select(*lines.columns, *[listed[c].alias(c) for c in BOOK_PAYLOAD],
                        listed["order_timestamp"].alias("valid_from"))


def order_lines_book_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines with their book's values at the moment of the order."""
    return lines_with_books_as_of(book_orders(spark, tables_dir), book_changes(spark, tables_dir))


LINES_BOOK_AS_OF_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_timestamp, o.line.book_id AS book_id, o.line.quantity AS quantity,
       o.line.subtotal AS subtotal, v.title, v.author, v.category, v.price, v.valid_from
FROM (SELECT order_id, customer_id, make_timestamp(order_timestamp * 1000000) AS order_timestamp,
             unnest(books) AS line FROM book_orders) o
LEFT JOIN ({BOOK_HISTORY_SQL}) v
  ON o.line.book_id = v.book_id AND v.valid_from <= o.order_timestamp
 AND (v.valid_to IS NULL OR o.order_timestamp < v.valid_to)
"""


def publish_current_books(table: VersionedTable, changes: DataFrame) -> int:
    """Save the catalog after ``changes`` as the table's next version; returns its number."""
    return table.overwrite(current_books(changes), "APPLY CHANGES")


def book_version_changes(table: VersionedTable, old: int, new: int) -> DataFrame:
    """What a downstream copy of version ``old`` must change to become version ``new``."""
    return keyed_changes(table.read(old), table.read(new), "book_id", BOOK_PAYLOAD)


def author_book_counts(books: DataFrame, refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Books per author (NULL one group) with the refresh time, recomputed in full."""
    stamp = F.lit(refreshed_at) if refreshed_at else F.current_timestamp()
    return (books.groupBy("author").agg(F.count(F.lit(1)).alias("books_count"))
            .withColumn("updated_time", stamp))


def author_counts_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current books per author in the change-applied book table, with the refresh time."""
    return author_book_counts(current_books(book_changes(spark, tables_dir)))


def sales_view(cleaned: DataFrame, books: DataFrame) -> DataFrame:
    """Order lines with the current title and the order's total quantity (not the line's)."""
    lines = cleaned.select(F.explode("books").alias("book"), "quantity")
    return (lines.join(books.select("book_id", "title"),
                       lines["book.book_id"] == books["book_id"], "inner")
            .select("title", "quantity"))


def books_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unstored view: order lines of cleaned orders with the current book title.

    The view shows no customer column, so orders aren't joined to customers.
    """
    valid = book_orders(spark, tables_dir).filter(F.col("order_id").isNotNull())
    return sales_view(valid, current_books(book_changes(spark, tables_dir)))


BOOKS_SALES_SQL = f"""
SELECT b.title, o.quantity
FROM (SELECT unnest(books) AS book, quantity FROM book_orders WHERE order_id IS NOT NULL) o
JOIN ({CURRENT_BOOKS_SQL}) b ON o.book.book_id = b.book_id
"""


CHANGE_STATUSES = ["INSERT", "UPDATE", "DELETE"]


def book_change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows that applying the feed ignores or treats specially, with the reason.

    Rows without a key or a sequence value are skipped by the keyed table;
    a status other than exactly INSERT, UPDATE or DELETE (such as a
    lower-case 'delete') is applied as an update.  Listing them lets the
    feed's producer fix them at the source.
    """
    changes = book_changes(spark, tables_dir)
    reason = (F.when(F.col("book_id").isNull(), F.lit("missing book_id"))
              .when(F.col("row_time").isNull(), F.lit("missing row_time"))
              .when(~F.col("row_status").isin(CHANGE_STATUSES),
                    F.lit("unknown row_status, applied as an update")))
    return (changes.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("book_id", "row_status", "row_time", "source_file", "reason"))


BOOK_CHANGE_REJECTS_SQL = """
SELECT book_id, row_status, row_time, source_file,
       CASE WHEN book_id IS NULL THEN 'missing book_id'
            WHEN row_time IS NULL THEN 'missing row_time'
            ELSE 'unknown row_status, applied as an update' END AS reason
FROM book_changes
WHERE book_id IS NULL OR row_time IS NULL OR row_status NOT IN ('INSERT', 'UPDATE', 'DELETE')
"""
