"""Reports over order lines and the catalog.

Scale notes:

* Line-level reports aggregate lines per book (and month or customer)
  *before* joining the catalog, so the join sees one row per book group
  rather than one per line, and popular books cannot skew it.
* Per-key picks (earliest copy of an order, conflicting copies) are ``min``
  and ``max`` aggregates over structs, which Spark combines map-side; no
  window has to hold a hot key's rows in one task.
* Ranks use ``operators.ranking``, never a window without a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.arrays import lines_subtotal
from lakeshelf.functions.time import epoch_to_timestamp, utc_date, utc_month
from lakeshelf.operators.ranking import top_k_per_group
from lakeshelf.session import workspace
from lakeshelf.sources.tables import book_catalog, book_changes, book_orders
from lakeshelf.tables.versioned import VersionedTable

# ---- lines and the catalog ----------------------------------------------------


def order_lines(orders: DataFrame, *keep: str) -> DataFrame:
    """One row per line: ``keep`` columns plus book_id, line_quantity, line_subtotal."""
    return (orders.select(*keep, F.explode("books").alias("_l"))
            .select(*keep, F.col("_l.book_id").alias("book_id"),
                    F.col("_l.quantity").alias("line_quantity"),
                    F.col("_l.subtotal").alias("line_subtotal")))


def orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to the catalog on the line's book id; unknown books vanish."""
    lines = book_orders(spark, tables_dir).select(
        "order_id", "order_timestamp", "customer_id", "quantity", F.explode("books").alias("line"))
    catalog = book_catalog(spark, tables_dir)
    return (lines.join(catalog, lines["line.book_id"] == catalog["book_id"], "inner")
            .select("order_id", "order_timestamp", "customer_id", "quantity", "line",
                    "book_id", "title", "author", "category", "price"))


ORDERS_ENRICHED_SQL = """
SELECT o.order_id, o.order_timestamp, o.customer_id, o.quantity, o.line,
       b.book_id, b.title, b.author, b.category, b.price
FROM (SELECT order_id, order_timestamp, customer_id, quantity, unnest(books) AS line FROM book_orders) o
JOIN book_catalog b ON o.line.book_id = b.book_id
"""


def category_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books sold and revenue per catalog category per UTC month; unknown books form a NULL category."""
    lines = order_lines(book_orders(spark, tables_dir).withColumn(
        "month", utc_month("order_timestamp")), "month")
    per_book = (lines.groupBy("book_id", "month")
                .agg(F.sum("line_quantity").alias("books"), F.sum("line_subtotal").alias("revenue")))
    catalog = book_catalog(spark, tables_dir).select("book_id", "category")
    return (per_book.join(catalog, "book_id", "left")
            .groupBy("category", "month")
            .agg(F.sum("books").alias("books"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue")))


CATEGORY_MONTHLY_SALES_SQL = """
SELECT b.category, CAST(date_trunc('month', make_timestamp(o.order_timestamp * 1000000)) AS DATE) AS month,
       CAST(sum(o.l.quantity) AS BIGINT) AS books, CAST(coalesce(sum(o.l.subtotal), 0) AS BIGINT) AS revenue
FROM (SELECT order_timestamp, unnest(books) AS l FROM book_orders) o
LEFT JOIN book_catalog b ON o.l.book_id = b.book_id
GROUP BY ALL
"""


def top_books_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling books of each category by copies sold; ties kept."""
    copies = (order_lines(book_orders(spark, tables_dir))
              .groupBy("book_id").agg(F.sum("line_quantity").alias("copies")))
    books = copies.join(book_catalog(spark, tables_dir).select("book_id", "title", "category"),
                        "book_id", "inner")
    return top_k_per_group(books, ["category"], "copies", k, salt_from=["book_id"]).select(
        "category", "book_id", "title", "copies", "rank")


TOP_BOOKS_PER_CATEGORY_SQL = """
SELECT category, book_id, title, copies, rnk AS rank FROM (
  SELECT b.category, b.book_id, b.title, c.copies,
         CAST(rank() OVER (PARTITION BY b.category ORDER BY c.copies DESC) AS INTEGER) AS rnk
  FROM (SELECT l.book_id AS book_id, CAST(sum(l.quantity) AS BIGINT) AS copies
        FROM (SELECT unnest(books) AS l FROM book_orders) GROUP BY 1) c
  JOIN book_catalog b ON c.book_id = b.book_id)
WHERE rnk <= 10
"""


def approx_category_line_quantiles(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line subtotals per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    map-side and merged after the shuffle; its rank error is 1/accuracy.
    """
    lines = order_lines(book_orders(spark, tables_dir)).filter(F.col("line_subtotal").isNotNull())
    catalog = book_catalog(spark, tables_dir).select("book_id", "category")
    q = F.percentile_approx("line_subtotal", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (lines.join(catalog, "book_id", "inner").groupBy("category")
            .agg(q.alias("_q"))
            .select("category", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


# ---- customers ----------------------------------------------------------------

def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: rows, distinct orders, books, amount spent, first and last UTC order day."""
    orders = book_orders(spark, tables_dir)
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.sum("quantity").alias("books"),
        F.sum(lines_subtotal("books")).alias("spent"),
        F.min(utc_date("order_timestamp")).alias("first_day"),
        F.max(utc_date("order_timestamp")).alias("last_day"))


CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       CAST(sum(quantity) AS BIGINT) AS books,
       CAST(sum(coalesce(list_sum(list_transform(books, lambda x: coalesce(x.subtotal, 0))), 0)) AS BIGINT) AS spent,
       CAST(min(make_timestamp(order_timestamp * 1000000)) AS DATE) AS first_day,
       CAST(max(make_timestamp(order_timestamp * 1000000)) AS DATE) AS last_day
FROM book_orders GROUP BY customer_id
"""


def customer_order_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the sorted set of order ids and the sorted set of book-id lists.

    ``collect_set`` skips NULLs (NULL order ids, NULL books) and keeps empty
    lists; it is combined map-side, so only each task's distinct values of
    a hot customer reach the final merge.
    """
    orders = book_orders(spark, tables_dir)
    return orders.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("order_id")).alias("orders_set"),
        F.sort_array(F.collect_set(F.col("books.book_id"))).alias("books_set"))


CUSTOMER_ORDER_SETS_SQL = """
SELECT customer_id,
       coalesce(list_sort(list_distinct(list(order_id) FILTER (WHERE order_id IS NOT NULL))), []) AS orders_set,
       coalesce(list_sort(list_distinct(list(list_transform(books, lambda x: x.book_id)) FILTER (WHERE books IS NOT NULL))), []) AS books_set
FROM book_orders GROUP BY customer_id
"""


def customer_distinct_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, every distinct non-NULL book id they ordered, sorted."""
    orders = book_orders(spark, tables_dir)
    pairs = (orders.select("customer_id", F.explode_outer("books.book_id").alias("book_id"))
             .distinct())
    return pairs.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("book_id")).alias("book_ids"))


CUSTOMER_DISTINCT_BOOKS_SQL = """
SELECT customer_id,
       coalesce(list_sort(list(DISTINCT b) FILTER (WHERE b IS NOT NULL)), []) AS book_ids
FROM (SELECT customer_id, unnest(CASE WHEN len(books) > 0 THEN list_transform(books, lambda x: x.book_id) ELSE [NULL] END) AS b
      FROM book_orders)
GROUP BY customer_id
"""


LISTED_BOOKS = [f"B{n:06d}" for n in range(1, 13)]


def book_quantities_pivot(orders: DataFrame, catalog: DataFrame,
                          books: list[str] = LISTED_BOOKS) -> DataFrame:
    """Per customer of the catalog-matched lines, quantities of the listed books, one column each.

    Each column is a sum over its own book's lines, so rows are summed per
    customer before they are shuffled.
    """
    lines = order_lines(orders, "customer_id")
    matched = lines.join(catalog.select("book_id"), "book_id", "inner")
    return matched.groupBy("customer_id").agg(*[
        F.sum(F.when(F.col("book_id") == b, F.col("line_quantity"))).alias(b) for b in books])


def transactions_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-book pivot, stored as a table (replacing any earlier version) and read back."""
    table = VersionedTable(spark, workspace(spark, "transactions"))
    pivot = book_quantities_pivot(book_orders(spark, tables_dir), book_catalog(spark, tables_dir))
    table.overwrite(pivot, "CREATE OR REPLACE TABLE AS SELECT", keep_schema=False)
    return table.read()


TRANSACTIONS_PIVOT_SQL = "SELECT customer_id, " + ", ".join(
    f"CAST(sum(q) FILTER (WHERE book_id = '{b}') AS BIGINT) AS {b}" for b in LISTED_BOOKS) + """
FROM (SELECT o.customer_id, o.l.book_id AS book_id, o.l.quantity AS q
      FROM (SELECT customer_id, unnest(books) AS l FROM book_orders) o
      JOIN book_catalog c ON o.l.book_id = c.book_id)
GROUP BY customer_id
"""


# ---- co-purchases -------------------------------------------------------------

def book_copurchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different books bought in the same order, with the number of such orders.

    Each order's distinct books are gathered into a sorted basket; identical
    baskets are counted once with a weight, so repeated rows, redeliveries
    and common baskets are paired only once.  Pairs are generated inside the
    basket with array functions and summed by pair.
    """
    orders = book_orders(spark, tables_dir).filter(F.col("order_id").isNotNull())
    order_books = (orders.select("order_id", F.explode("books.book_id").alias("book_id"))
                   .filter(F.col("book_id").isNotNull()))
    baskets = (order_books.groupBy("order_id")
               .agg(F.sort_array(F.collect_set("book_id")).alias("basket"))
               .filter(F.size("basket") >= 2)
               .groupBy("basket").agg(F.count(F.lit(1)).alias("weight")))
    # Pairs take far more memory than their baskets, by whose size adaptive execution merges partitions.
    # It keeps a given number of them, and the weight tells Spark that this isn't the partitioning it has.
    baskets = baskets.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "basket", "weight")
    n = F.size("basket")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.slice("basket", i + 2, n),
                              lambda b: F.struct(F.get(F.col("basket"), i).alias("book_a"),
                                                 b.alias("book_b")))))
    return (baskets.select(F.explode(pairs).alias("p"), "weight")
            .groupBy(F.col("p.book_a").alias("book_a"), F.col("p.book_b").alias("book_b"))
            .agg(F.sum("weight").alias("orders")))


BOOK_COPURCHASE_PAIRS_SQL = """
WITH ob AS (
  SELECT DISTINCT order_id, l.book_id AS book_id
  FROM (SELECT order_id, unnest(books) AS l FROM book_orders WHERE order_id IS NOT NULL)
  WHERE l.book_id IS NOT NULL)
SELECT a.book_id AS book_a, b.book_id AS book_b, CAST(count(*) AS BIGINT) AS orders
FROM ob a JOIN ob b ON a.order_id = b.order_id AND a.book_id < b.book_id
GROUP BY ALL
"""


# ---- landing-file reports -------------------------------------------------------

def file_number(source_file: str = "source_file"):
    """The number in a landing file name such as ``orders-raw/00042.parquet``."""
    return F.regexp_extract(F.col(source_file), r"(\d+)(?!.*\d)", 1).cast("long")


def orders_late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, rows older than anything landed in earlier files, the oldest such row.

    The per-file maximum is one row per file; its running maximum over
    earlier files is a window over that small table, then joined back.
    """
    orders = book_orders(spark, tables_dir).withColumn("_n", file_number())
    per_file = orders.groupBy("_n").agg(F.max("order_timestamp").alias("_max"))
    earlier = Window.orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    bars = per_file.select("_n", F.max("_max").over(earlier).alias("_bar"))
    late = F.col("order_timestamp") < F.col("_bar")
    return (orders.join(bars, "_n", "left")
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
                 F.min(F.when(late, F.col("order_timestamp"))).alias("_oldest"))
            .select("source_file", "rows", "late_rows",
                    epoch_to_timestamp("_oldest").alias("oldest_late")))


ORDERS_LATE_ARRIVALS_SQL = """
WITH o AS (SELECT *, CAST(regexp_extract(source_file, '(\\d+)\\.[a-z]+$', 1) AS BIGINT) AS n FROM book_orders),
f AS (SELECT n, max(order_timestamp) AS mx FROM o GROUP BY n),
bar AS (SELECT n, max(mx) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bar FROM f)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_timestamp < bar) AS BIGINT) AS late_rows,
       make_timestamp(min(order_timestamp) FILTER (WHERE order_timestamp < bar) * 1000000) AS oldest_late
FROM o LEFT JOIN bar USING (n) GROUP BY source_file
"""


def duplicate_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers on two or more rows: copies, distinct files, and whether the copies differ.

    Copies differ exactly when the least and greatest of the row structs
    (all columns but source_file, NULL equal to NULL) differ.
    """
    orders = book_orders(spark, tables_dir).filter(F.col("order_id").isNotNull())
    row = F.struct("order_timestamp", "customer_id", "quantity", "books")
    return (orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("source_file").alias("files"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .filter(F.col("copies") >= 2)
            .select("order_id", "copies", "files",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       count(DISTINCT (order_timestamp, customer_id, quantity, books)) > 1 AS conflicting
FROM book_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""


def earliest_copies(orders: DataFrame) -> DataFrame:
    """One row per order_id: the copy from the lowest-numbered file, then the oldest timestamp."""
    pick = F.struct(file_number().alias("_n"), "order_timestamp", "customer_id", "quantity",
                    "books", "source_file")
    return (orders.filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.min(pick).alias("_k"))
            .select("order_id", "_k.order_timestamp", "_k.customer_id", "_k.quantity",
                    "_k.books", "_k.source_file"))


def silver_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated orders: one row per order number, from its earliest landing file."""
    return earliest_copies(book_orders(spark, tables_dir))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per UTC order day (HyperLogLog++, mergeable map-side)."""
    return (book_orders(spark, tables_dir)
            .groupBy(utc_date("order_timestamp").alias("order_day"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def orders_unknown_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book ids on order lines that the catalog does not hold, with how much they sold.

    One row per unknown non-NULL book id: lines and copies (every line and
    row counted), distinct orders, and whether the change feed ever names
    the book (a book added by the feed but missing from the catalog export,
    as opposed to an id no source knows).  Lines are summed per book before
    the anti join, so the join sees one row per book.
    """
    per_book = (order_lines(book_orders(spark, tables_dir), "order_id")
                .filter(F.col("book_id").isNotNull())
                .groupBy("book_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("line_quantity").alias("copies"),
                     F.countDistinct("order_id").alias("orders")))
    unknown = per_book.join(book_catalog(spark, tables_dir).select("book_id"), "book_id",
                            "left_anti")
    in_feed = (book_changes(spark, tables_dir).select("book_id").distinct()
               .withColumn("in_change_feed", F.lit(True)))
    return (unknown.join(in_feed, "book_id", "left")
            .select("book_id", "lines", "copies", "orders",
                    F.coalesce("in_change_feed", F.lit(False)).alias("in_change_feed")))


ORDERS_UNKNOWN_BOOKS_SQL = """
WITH l AS (SELECT order_id, unnest(books) AS b FROM book_orders),
p AS (SELECT b.book_id AS book_id, count(*) AS lines, sum(b.quantity) AS copies,
             count(DISTINCT order_id) AS orders
      FROM l WHERE b.book_id IS NOT NULL GROUP BY 1)
SELECT book_id, CAST(lines AS BIGINT) AS lines, CAST(copies AS BIGINT) AS copies,
       CAST(orders AS BIGINT) AS orders,
       book_id IN (SELECT book_id FROM book_changes WHERE book_id IS NOT NULL) AS in_change_feed
FROM p WHERE book_id NOT IN (SELECT book_id FROM book_catalog)
"""
