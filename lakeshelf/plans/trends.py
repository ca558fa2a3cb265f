"""How customers and sales develop: cohorts, price changes, and what to suggest next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.time import epoch_to_timestamp, utc_month
from lakeshelf.operators.as_of import as_of_join
from lakeshelf.operators.cdc import change_history
from lakeshelf.plans.analytics import BOOK_COPURCHASE_PAIRS_SQL, book_copurchase_pairs
from lakeshelf.plans.books import BOOK_HISTORY_SQL, BOOK_PAYLOAD, CURRENT_BOOKS_SQL, current_books
from lakeshelf.session import workspace
from lakeshelf.sources.tables import book_changes, book_orders


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in each later month.

    Orders are reduced to one row per customer and month before anything else.
    """
    active = (book_orders(spark, tables_dir).where("customer_id IS NOT NULL")
              .groupBy("customer_id", utc_month("order_timestamp").alias("month")).agg(F.lit(1)))
    months = active.groupBy("customer_id").agg(F.collect_list("month").alias("months"))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
               .groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("customers")))
    # One row per pair of months is left here.
    first = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", first)


RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', make_timestamp(order_timestamp * 1000000))::DATE AS month
           FROM book_orders WHERE customer_id IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS customers, any_value(cohort_size) AS cohort_size
FROM c JOIN s USING (cohort_month) GROUP BY ALL
"""


def sold_so_far(orders: DataFrame) -> DataFrame:
    """Copies of each book sold up to and at each moment it was sold: book_id, at, total.

    Totals are first summed per day, then within each day, so a book that sells all
    the time is spread over its days.
    """
    sold = (orders.select(epoch_to_timestamp("order_timestamp").alias("at"), F.inline("books"))
            .where("book_id IS NOT NULL AND quantity IS NOT NULL").groupBy("book_id", "at").agg(F.sum("quantity").alias("sold"))
            .withColumn("day", F.floor(F.unix_seconds("at") / 86400)))
    days = sold.groupBy("book_id", "day").agg(F.sum("sold").alias("in_day"))
    before = days.select("book_id", "day", (F.sum("in_day").over(
        Window.partitionBy("book_id").orderBy("day")) - F.col("in_day")).alias("before"))
    within = F.sum("sold").over(Window.partitionBy("book_id", "day").orderBy("at"))
    return sold.withColumn("within", within).join(before, ["book_id", "day"]).select(
        "book_id", "at", (F.col("before") + F.col("within")).alias("total"))


def price_change_effect(orders: DataFrame, changes: DataFrame, days: int = 30) -> DataFrame:
    """Copies sold in the ``days`` before and after every price change of a book.

    Each change looks up three running totals instead of reading the sales of its
    period, so changes that follow each other closely cost no more than others.
    """
    versions = change_history(changes, "book_id", "row_time", "row_status", BOOK_PAYLOAD)
    old = versions.select("book_id", F.col("valid_to").alias("changed_at"), F.col("price").alias("old_price"))
    new = versions.select("book_id", F.col("valid_from").alias("changed_at"), F.col("price").alias("new_price"))
    priced = new.join(old, ["book_id", "changed_at"]).where("old_price != new_price")
    # A total just before a moment leaves out what was sold at that very moment.
    points = F.explode(F.array(*[F.struct(
        F.timestamp_micros(F.unix_micros("changed_at") + F.lit(shift * days * 86_400_000_000 - 1)).alias("at"),
        F.lit(before).alias("in_before"), F.lit(after).alias("in_after"))
        for shift, before, after in ((-1, -1, 0), (0, 1, -1), (1, 0, 1))]))
    asked = priced.withColumn("point", points).select("*", "point.*").drop("point")
    found = as_of_join(asked, sold_so_far(orders), "book_id", "at", "sales", bucket_seconds=86400)
    total = F.coalesce("sales.total", F.lit(0))
    return found.groupBy("book_id", "changed_at", "old_price", "new_price").agg(
        F.sum(total * F.col("in_before")).alias("copies_before"), F.sum(total * F.col("in_after")).alias("copies_after"))


def book_price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies sold in the 30 days before and after each price change in the catalog's history."""
    return price_change_effect(book_orders(spark, tables_dir), book_changes(spark, tables_dir))


PRICE_CHANGE_EFFECT_SQL = f"""
WITH v AS ({BOOK_HISTORY_SQL}),
p AS (SELECT n.book_id, n.valid_from AS changed_at, o.price AS old_price, n.price AS new_price
      FROM v n JOIN v o ON n.book_id = o.book_id AND n.valid_from = o.valid_to WHERE n.price != o.price),
s AS (SELECT line.book_id AS book_id, line.quantity AS quantity, make_timestamp(order_timestamp * 1000000) AS sold_at
      FROM (SELECT order_timestamp, unnest(books) AS line FROM book_orders))
SELECT p.book_id, changed_at, old_price, new_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE sold_at < changed_at), 0) AS BIGINT) AS copies_before,
       CAST(coalesce(sum(quantity) FILTER (WHERE sold_at >= changed_at), 0) AS BIGINT) AS copies_after
FROM p LEFT JOIN s ON p.book_id = s.book_id AND sold_at >= changed_at - INTERVAL 30 DAY AND sold_at < changed_at + INTERVAL 30 DAY
GROUP BY ALL
"""

RELATED_BOOKS = 10
TITLE_COPIES = 8


def related_books(pairs: DataFrame, books: DataFrame, most: int = RELATED_BOOKS) -> DataFrame:
    """For each book the current ones that share the most orders with it: book_id, related, title, orders."""
    both_ways = F.explode(F.array(F.struct(F.col("book_a").alias("book_id"), F.col("book_b").alias("related")),
                                  F.struct(F.col("book_b").alias("book_id"), F.col("book_a").alias("related"))))
    # Hashed, as pairs far outnumber books and would be sorted for this join and again for their ranks.
    current = books.select(F.col("book_id").alias("related"), "title").hint("shuffle_hash")
    order = Window.partitionBy("book_id").orderBy(F.desc("orders"), "related")
    ranked = (pairs.select("orders", both_ways.alias("pair")).select("pair.*", "orders")
              .join(current.select("related"), "related", "left_semi")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place"))
    # Titles come last: the sort for the ranks holds every pair, and would hold a title with each.
    # A few books are related to most others, so each title has copies for several tasks.
    titles = current.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(TITLE_COPIES - 1))))
    return (ranked.withColumn("copy", F.pmod(F.hash("book_id"), F.lit(TITLE_COPIES)))
            .join(titles, ["related", "copy"]).drop("copy"))


def customer_book_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books for each customer that are often bought with those of their latest order, and that they don't have.

    The related books are saved as a table first, as a shop would keep them.
    """
    path = f"{workspace(spark, 'related_books')}/related"
    related_books(book_copurchase_pairs(spark, tables_dir), current_books(book_changes(spark, tables_dir))).write.parquet(path)
    related = spark.read.parquet(path)
    bought = (book_orders(spark, tables_dir).where("customer_id IS NOT NULL")
              .select("customer_id", "order_timestamp", F.explode("books.book_id").alias("book_id")).where("book_id IS NOT NULL")
              .groupBy("customer_id", "book_id").agg(F.max("order_timestamp").alias("last")))
    latest = bought.withColumn("newest", F.max("last").over(Window.partitionBy("customer_id"))).where("last = newest")
    return (latest.select("customer_id", "book_id").join(related.hint("shuffle_hash"), "book_id")
            .groupBy("customer_id", F.col("related").alias("book_id"), "title").agg(F.sum("orders").alias("shared_orders"))
            .join(bought, ["customer_id", "book_id"], "left_anti").select("customer_id", "book_id", "title", "shared_orders"))


BOOK_SUGGESTIONS_SQL = f"""
WITH pairs AS ({BOOK_COPURCHASE_PAIRS_SQL}), current AS ({CURRENT_BOOKS_SQL}),
r AS (SELECT x.book_id, x.related, c.title, x.orders,
             row_number() OVER (PARTITION BY x.book_id ORDER BY x.orders DESC, x.related) AS place
      FROM (SELECT book_a AS book_id, book_b AS related, orders FROM pairs
            UNION ALL SELECT book_b, book_a, orders FROM pairs) x JOIN current c ON x.related = c.book_id),
lines AS (SELECT customer_id, order_timestamp, line.book_id AS book_id
          FROM (SELECT customer_id, order_timestamp, unnest(books) AS line FROM book_orders WHERE customer_id IS NOT NULL)
          WHERE line.book_id IS NOT NULL),
latest AS (SELECT DISTINCT customer_id, book_id FROM lines l WHERE order_timestamp = (
           SELECT max(order_timestamp) FROM lines m WHERE m.customer_id = l.customer_id))
SELECT l.customer_id, r.related AS book_id, r.title, CAST(sum(r.orders) AS BIGINT) AS shared_orders
FROM latest l JOIN r ON l.book_id = r.book_id AND r.place <= {RELATED_BOOKS}
WHERE NOT EXISTS (SELECT 1 FROM lines b WHERE b.customer_id = l.customer_id AND b.book_id = r.related)
GROUP BY ALL
"""
