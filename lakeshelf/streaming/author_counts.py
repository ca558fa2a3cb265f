"""Books per author, kept up to date with each delivery of the change feed.

A run reads only the files that are new.  For each book it compares the author
before and after every delivery, which gives +1 or -1 for the authors
concerned; added to the stored counts, these differences are the new counts.
The result is the same whether deliveries are taken in one by one or together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.operators.cdc import change_rank_struct, winners
from lakeshelf.plans.books import BOOK_PAYLOAD
from lakeshelf.streaming.hops import add_changes
from lakeshelf.streaming.io import AVAILABLE_NOW, each_batch
from lakeshelf.tables.versioned import VersionedTable


def delivery_number(source_file: str):
    """The number in a delivery's file name; higher ones land later."""
    return F.regexp_extract(source_file, r"(\d+)(?!.*\d)", 1).cast("long")


def author_moves(state: DataFrame, changes: DataFrame) -> DataFrame:
    """How each delivery changes the number of books per author: source_file, delivery, author, difference.

    ``state`` holds the winning changes of each book before these deliveries.
    """
    per_delivery = (changes.where("book_id IS NOT NULL AND row_time IS NOT NULL")
                    .withColumn("delivery", delivery_number("source_file")).groupBy("book_id", "delivery", "source_file")
                    .agg(F.max(change_rank_struct("row_time", "row_status", BOOK_PAYLOAD)).alias("change")))
    known = winners(state.join(per_delivery, "book_id", "left_semi"), "book_id").select(
        "book_id", F.lit(-1).cast("long").alias("delivery"), F.struct("seq", "is_delete", *BOOK_PAYLOAD).alias("change"))
    order = Window.partitionBy("book_id").orderBy("delivery", "source_file")
    so_far = per_delivery.unionByName(known, allowMissingColumns=True).withColumn("now", F.max("change").over(order))
    so_far = so_far.withColumn("before", F.lag("now").over(order)).where("source_file IS NOT NULL")

    def listed(change: str, difference: int):
        return F.when(~F.col(f"{change}.is_delete"), F.struct(
            F.col(f"{change}.author").alias("author"), F.lit(difference).cast("long").alias("difference")))
    moves = so_far.select("source_file", "delivery", F.explode(F.array_compact(F.array(listed("before", -1), listed("now", 1)))).alias("m"))
    return (moves.groupBy("source_file", "delivery", "m.author").agg(F.sum("m.difference").alias("difference"))
            .where("difference != 0"))


class AuthorCounts:
    """Tables under ``root``: books, their last changes; counts, books per author; changes, what each delivery changed."""

    def __init__(self, spark, root: str):
        self.books = VersionedTable(spark, f"{root}/books")
        self.counts = VersionedTable(spark, f"{root}/counts")
        self.changes = VersionedTable(spark, f"{root}/changes")
        self.checkpoint = f"{root}/checkpoint"
        if not self.books.exists():
            self.changes.create(_schema(spark, "source_file STRING, author STRING, old_count BIGINT, new_count BIGINT"))
            self.counts.create(_schema(spark, "author STRING, books_count BIGINT"))
            self.books.create(_schema(spark, "book_id STRING, seq TIMESTAMP, is_delete BOOLEAN, title STRING, author STRING, "
                                             "category STRING, price DOUBLE"))

    def take_in(self, feed: DataFrame, trigger: str = AVAILABLE_NOW) -> None:
        """Read the deliveries that are new in ``feed``, a stream of change rows with their ``source_file``.

        A delivery must not arrive before one with a lower number.  The three
        tables are written in turn, each once per micro-batch; all are computed
        from the state before it, which stays readable, so a run that was
        interrupted between them ends with the same tables.
        """
        each_batch(feed, self.books, self._publish, self.checkpoint, trigger)

    def _publish(self, rows: DataFrame, query_id: str, batch_id: int) -> None:
        books = self.books.read()
        moves = author_moves(books, rows)
        if not self.changes.has_batch(query_id, batch_id):
            order = Window.partitionBy("author").orderBy("delivery", "source_file")
            running = moves.withColumn("after", F.sum("difference").over(order))
            counts = self.counts.read().select(F.col("author").alias("known"), "books_count")
            start = F.coalesce("books_count", F.lit(0))
            self.changes.append(
                running.join(counts, F.col("author").eqNullSafe(F.col("known")), "left").select(
                    "source_file", "author", (start + F.col("after") - F.col("difference")).alias("old_count"),
                    (start + F.col("after")).alias("new_count")),
                "STREAMING UPDATE", query_id=query_id, batch_id=batch_id)
        if not self.counts.has_batch(query_id, batch_id):
            added = moves.select("author", F.col("difference").alias("books_count"))
            self.counts.overwrite(
                self.counts.read().unionByName(added).groupBy("author").agg(F.sum("books_count").alias("books_count"))
                .where("books_count != 0"), "STREAMING UPDATE", query_id=query_id, batch_id=batch_id)
        add_changes(self.books, rows, query_id, batch_id)


def _schema(spark, ddl: str):
    return spark.createDataFrame([], ddl).schema
