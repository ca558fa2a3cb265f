"""Incremental bronze -> silver -> gold hops for orders, and streaming book feeds.

Every hop is a Structured Streaming query with its own checkpoint, so it
resumes where it stopped, reads each input file or row once, and can be
stopped and restarted between file arrivals.  The hops share only tables.

* bronze: new landed files, plus ``arrival_time`` (the micro-batch time) and
  ``source_file`` (read from the scan's ``_metadata``).  Spark's file sink.
* silver: bronze read as a stream, joined to the customer lookup
  (stream-static join: the lookup is re-read per micro-batch and hashed, so
  orders need no sort).
* gold: a complete-mode aggregate over silver; each micro-batch rewrites
  the gold table in full.  State is never evicted: late rows always count
  in their own day, as the rollup has no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.arrays import lines_subtotal
from lakeshelf.functions.time import utc_day_start_of
from lakeshelf.operators.cdc import current_rows, latest_change_state, winners
from lakeshelf.plans.analytics import earliest_copies
from lakeshelf.plans.orders import daily_customer_books, enrich_silver
from lakeshelf.sources.tables import BOOK_CHANGE_SCHEMA, ORDER_COLUMNS
from lakeshelf.session import unique_name
from lakeshelf.streaming.io import (
    AVAILABLE_NOW, append_files, append_versions, each_batch, file_stream, replace_versions, sql_on_stream,
    stored_schema)
from lakeshelf.tables.versioned import VersionedTable


def ingest_files(spark: SparkSession, landing_dir: str, target: str | VersionedTable, checkpoint: str,
                 schema_location: str, fmt: str = "parquet", with_lineage: bool = False,
                 trigger: str = AVAILABLE_NOW, options: dict | None = None) -> None:
    """Load each new file of a landing folder once into an append-only table.

    ``target`` is a versioned table, created on the first run, or a folder for
    Spark's file sink.  With a versioned table, removing the checkpoint and
    running again loads every file again; a sink folder refuses a new
    checkpoint.

    The schema is inferred on the first run and stored at ``schema_location``;
    the checkpoint records which files were loaded.  With ``with_lineage``,
    rows also get ``arrival_time`` and ``source_file`` (full file path).
    """
    schema = stored_schema(spark, landing_dir, fmt, schema_location, options)
    stream = file_stream(spark, landing_dir, fmt, schema, options)
    if with_lineage:
        stream = stream.select(*schema.fieldNames(),
                               F.current_timestamp().alias("arrival_time"),
                               F.col("_metadata.file_path").alias("source_file"))
    if isinstance(target, str):
        append_files(stream, target, checkpoint, trigger=trigger)
        return
    if not target.exists():
        target.create(stream.schema)
    append_versions(stream, target, checkpoint, trigger)


def read_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A file-sink table folder read as a stream (committed files only, each once)."""
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)


def silver_hop(spark: SparkSession, bronze_dir: str, customers: DataFrame, silver_dir: str,
               checkpoint: str, trigger: str = AVAILABLE_NOW) -> None:
    """Bronze orders to silver: known customers, positive quantities, names and timestamp."""
    bronze = read_folder_stream(spark, bronze_dir).select(*ORDER_COLUMNS)
    append_files(enrich_silver(bronze, customers), silver_dir, checkpoint, trigger=trigger)


def gold_hop(spark: SparkSession, silver_dir: str, gold: VersionedTable, checkpoint: str,
             trigger: str = AVAILABLE_NOW) -> None:
    """Silver to gold: books per customer and day, the whole table rewritten each batch."""
    silver = read_folder_stream(spark, silver_dir)
    replace_versions(daily_customer_books(silver), gold, checkpoint, trigger)


class ReconciliationError(RuntimeError):
    """Rows or books are missing from a hop, or too many."""


def reconcile_hops(bronze: DataFrame, silver: DataFrame, gold: DataFrame, customers: DataFrame) -> DataFrame:
    """What became of every bronze row, by landing file: source_file, outcome, rows, books.

    ``outcome`` is ``silver``, or why silver leaves the row out.  The sums are
    checked against the written tables: every bronze row has one outcome, silver
    has as many rows as say so, and gold as many books.  If not, a
    ReconciliationError tells which.
    """
    known = customers.select("customer_id", F.lit(True).alias("known"))
    counted = bronze.groupBy("source_file", "customer_id", (F.col("quantity") > 0).alias("filled")).agg(
        F.count("*").alias("rows"), F.sum("quantity").alias("books"))
    outcome = (F.when(F.col("customer_id").isNull(), "no_customer_id").when(F.col("known").isNull(), "unknown_customer")
               .when(~F.coalesce("filled", F.lit(False)), "no_books").otherwise("silver"))
    report = (counted.join(known, "customer_id", "left").groupBy("source_file", outcome.alias("outcome"))
              .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("books"), F.lit(0)).alias("books")))
    kept = F.col("outcome") == "silver"
    said = report.agg(F.sum("rows"), F.sum(F.when(kept, F.col("rows"))), F.sum(F.when(kept, F.col("books")))).first()
    held = (bronze.count(), silver.count(), gold.agg(F.sum("books_counts")).first()[0])
    for name, expected, found in zip(("bronze rows", "silver rows", "books in gold"), said, held, strict=True):
        if (expected or 0) != (found or 0):
            raise ReconciliationError(f"{name}: {found or 0} are there, {expected or 0} should be")
    return report


def spend_hop(spark: SparkSession, silver_dir: str, table: VersionedTable, checkpoint: str,
              trigger: str = AVAILABLE_NOW) -> None:
    """Silver to gold: amount spent per customer and day (line subtotals, NULLs skipped)."""
    silver = read_folder_stream(spark, silver_dir)
    daily = (silver.groupBy("customer_id", utc_day_start_of("order_timestamp").alias("order_date"))
             .agg(F.sum(lines_subtotal("books")).alias("spent")))
    replace_versions(daily, table, checkpoint, trigger)


#: Order or customer ids that are sent to every executor at most, about 30 MB.
BROADCAST_IDS = 1_000_000


def unique_orders_hop(spark: SparkSession, orders: DataFrame, table: VersionedTable,
                      checkpoint: str, trigger: str = AVAILABLE_NOW) -> None:
    """Keep one row per order number from a stream of landed order rows.

    Each micro-batch is reduced to its earliest copy per order id (lowest
    file number, then oldest timestamp), and only order ids not yet in the
    table are appended: an insert-only merge, so the table itself remembers
    the ids seen across restarts.  Files are read in file-number order, so a
    redelivery in a later file never replaces the kept copy.
    """
    def publish(batch: DataFrame, query_id: str, batch_id: int) -> None:
        earliest = earliest_copies(batch)
        if not table.exists():
            table.create(earliest.schema)
        if not table.num_rows():
            # Nothing to compare with, so the rows are written as they are reduced.
            table.append(earliest, "STREAMING UPDATE", by_position=False, query_id=query_id, batch_id=batch_id)
            return
        earliest.persist()
        seen = table.read().select("order_id")
        if earliest.count() <= BROADCAST_IDS:
            # A micro-batch is small beside the table, whose ids then need not be shuffled.
            seen = seen.join(F.broadcast(earliest.select("order_id")), "order_id", "left_semi")
        new = earliest.join(seen, "order_id", "left_anti")
        table.append(new, "STREAMING UPDATE", by_position=False, query_id=query_id, batch_id=batch_id)
        earliest.unpersist()

    each_batch(orders, table, publish, checkpoint, trigger)


def books_bronze(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint: str,
                 trigger: str = AVAILABLE_NOW) -> None:
    """Land change-feed JSON files into a bronze folder, each file once, typed columns."""
    stream = file_stream(spark, landing_dir, "json", BOOK_CHANGE_SCHEMA,
                         {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    append_files(stream, bronze_dir, checkpoint, trigger=trigger)


BOOK_PAYLOAD = ["title", "author", "category", "price"]


def books_silver(spark: SparkSession, changes: DataFrame | VersionedTable, state: VersionedTable,
                 checkpoint: str, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Apply a change feed to a keyed state table; returns the live books.

    Each micro-batch is reduced to one winning change per key, deletes
    included, and appended to the state; readers take the winner of the
    winners.  So a batch costs what its own rows cost.  Once appended rows
    outnumber those of the last rewrite, the state is rewritten with one row
    per key, which keeps it within twice that size.  The fold is a ``max``, so
    a replayed or re-ordered batch gives the same books.
    """
    each_batch(changes, state, lambda *batch: add_changes(state, *batch), checkpoint, trigger)
    return live_books(state)


def add_changes(state: VersionedTable, changes: DataFrame, query_id: str, batch_id: int) -> None:
    """Add the winning change of each book to a state table, as one batch of a stream."""
    won = latest_change_state(changes, "book_id", "row_time", "row_status", BOOK_PAYLOAD)
    if state.exists():
        state.append(won, "STREAMING UPDATE", by_position=False, query_id=query_id, batch_id=batch_id)
    else:
        state.create(won, operation="STREAMING UPDATE", query_id=query_id, batch_id=batch_id)
    if state.num_rows() > 2 * state.rewritten_rows():
        state.overwrite(winners(state.read(), "book_id"), "OPTIMIZE")


def live_books(state: VersionedTable) -> DataFrame:
    """The current books of a change-applied state table (tombstones hidden)."""
    return current_rows(winners(state.read(), "book_id"), "book_id", BOOK_PAYLOAD)


# ``live_books`` for a stored view, over the name of the state table.
LIVE_BOOKS_SQL = """
SELECT book_id, last.title, last.author, last.category, last.price
FROM (SELECT book_id, max(struct(seq, is_delete, title, author, category, price)) AS last
      FROM {state} GROUP BY book_id)
WHERE NOT last.is_delete"""


def author_counts_stream(spark: SparkSession, catalog_stream: DataFrame, table: VersionedTable,
                         checkpoint: str, trigger: str = AVAILABLE_NOW) -> None:
    """Running count of books per author, the whole count table rewritten each batch.

    The count is SQL over the stream, registered as a temp view.
    """
    view = unique_name("catalog_stream")
    counts = sql_on_stream(spark, catalog_stream, view, f"""
        SELECT author, count(book_id) AS total_books FROM {view} GROUP BY author""")
    replace_versions(counts, table, checkpoint, trigger)
    spark.catalog.dropTempView(view)


def silver_parking_hop(orders: DataFrame, customers: DataFrame, silver: VersionedTable, parked: VersionedTable,
                       checkpoint: str, trigger: str = AVAILABLE_NOW) -> None:
    """Orders of known customers to silver; those of customers still unknown are parked as they came."""
    def publish(batch: DataFrame, query_id: str, batch_id: int) -> None:
        if not silver.has_batch(query_id, batch_id):
            silver.append(enrich_silver(batch, customers), "STREAMING UPDATE", query_id=query_id, batch_id=batch_id)
        waiting = batch.where("quantity > 0 AND customer_id IS NOT NULL")
        unknown = (waiting.select("customer_id").distinct()
                   .join(customers.select("customer_id"), "customer_id", "left_anti").persist())
        # Few customers are unknown as a rule, and then the orders need not be shuffled a second time.
        ids = F.broadcast(unknown) if unknown.count() <= BROADCAST_IDS else unknown.hint("shuffle_hash")
        parked.append(waiting.join(ids, "customer_id", "left_semi"), "STREAMING UPDATE", by_position=False,
                      query_id=query_id, batch_id=batch_id)
        unknown.unpersist()

    if not silver.exists():
        silver.create(enrich_silver(orders, customers).schema)
    if not parked.exists():
        parked.create(orders.schema)
    each_batch(orders, parked, publish, checkpoint, trigger)


# Names backfills in the history of the silver table; their number is the parked table's version.
BACKFILL = "backfill"


def backfill_silver(silver: VersionedTable, parked: VersionedTable, new_customers: DataFrame) -> None:
    """Append the parked orders of customers that a new export names, each once.

    Of several rows for one customer the latest ``updated`` counts, then the
    greatest email and profile.  What was appended leaves the parked table, so
    running the same backfill again adds nothing.  A run that ended between the
    two steps is recognised by the version it had read and only tidied up.
    """
    latest = (new_customers.where("customer_id IS NOT NULL").groupBy("customer_id")
              .agg(F.max(F.struct("updated", "email", "profile")).alias("last"))
              .select("customer_id", "last.email", "last.profile", "last.updated"))
    version = parked.latest_version()
    released = parked.read().join(latest, "customer_id", "left_semi")
    if released.isEmpty():
        return
    if not silver.has_batch(BACKFILL, version):
        silver.append(enrich_silver(parked.read(), latest), "BACKFILL", query_id=BACKFILL, batch_id=version)
    parked.overwrite(parked.read().join(latest, "customer_id", "left_anti").select(*parked.schema().fieldNames()), "DELETE")
