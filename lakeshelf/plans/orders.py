"""Order hops and order-shaped queries of the bookstore.

Bronze is the raw order rows, silver adds customer names and a real
timestamp, gold rolls books up per customer and day.  The batch plans here
are the same transformations the streaming hops run per micro-batch.

Scale notes: customer names are extracted from the JSON profile on the
lookup side (once per customer, not once per order).  Rollups aggregate
orders per (customer, day) before joining the lookup, so the join sees one
row per customer-day, and a customer holding a large share of all orders
cannot skew it.  There, adaptive execution broadcasts the lookup only when its
measured size is small.  Where whole orders are joined, each task keeps its
part of the lookup in a hash table and reads the orders past it.  Orders are
never sorted, so one customer's many orders take no more memory than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.arrays import discounted_subtotals, lines_with_min_copies
from lakeshelf.functions.json import json_path
from lakeshelf.functions.time import epoch_to_timestamp, utc_day_start
from lakeshelf.operators.quality import DROP, WARN, Rule, keep_passing, rule_counts
from lakeshelf.sources.tables import ORDER_COLUMNS, book_orders, customer_accounts

SILVER_COLUMNS = ["order_id", "quantity", "customer_id", "f_name", "l_name",
                  "order_timestamp", "books"]
CLEANED_COLUMNS = SILVER_COLUMNS + ["country"]
GOLD_KEYS = ["customer_id", "f_name", "l_name", "order_date"]


# ---- lookups ------------------------------------------------------------------

def customer_names(customers: DataFrame, with_country: bool = False) -> DataFrame:
    """customer_id with f_name, l_name (and country) read from the JSON profile."""
    cols = [F.col("customer_id"),
            json_path("profile", "first_name").alias("f_name"),
            json_path("profile", "last_name").alias("l_name")]
    if with_country:
        cols.append(json_path("profile", "address.country").alias("country"))
    return customers.select(*cols)


# ---- silver -----------------------------------------------------------------

def enrich_silver(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers and positive quantities, with names and a real timestamp."""
    names = customer_names(customers)
    return (orders.filter(F.col("quantity") > 0)
            .join(names.hint("shuffle_hash"), "customer_id", "inner")
            .select("order_id", "quantity", "customer_id", "f_name", "l_name",
                    epoch_to_timestamp("order_timestamp").alias("order_timestamp"), "books"))


def silver_orders_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders over the whole order table, in batch."""
    return enrich_silver(book_orders(spark, tables_dir), customer_accounts(spark, tables_dir))


_PROFILE_TEXT = "CASE WHEN json_valid({p}) THEN json_extract_string({p}, '{path}') END"


def _duck_json(p: str, path: str) -> str:
    return _PROFILE_TEXT.format(p=p, path=path)


def _duck_ts(seconds: str) -> str:
    return f"make_timestamp(({seconds}) * 1000000)"


def _duck_day(seconds: str) -> str:
    return _duck_ts(f"{seconds} - ((({seconds}) % 86400) + 86400) % 86400")


SILVER_ORDERS_SQL = f"""
SELECT o.order_id, o.quantity, o.customer_id,
       {_duck_json('c.profile', '$.first_name')} AS f_name,
       {_duck_json('c.profile', '$.last_name')} AS l_name,
       {_duck_ts('o.order_timestamp')} AS order_timestamp,
       o.books
FROM book_orders o JOIN customer_accounts c ON o.customer_id = c.customer_id
WHERE o.quantity > 0
"""


# ---- gold -------------------------------------------------------------------

def daily_customer_books(silver: DataFrame) -> DataFrame:
    """Books per (customer, names, UTC day) from silver rows."""
    return (silver.withColumn("order_date", utc_day_start(F.unix_seconds("order_timestamp")))
            .groupBy(*GOLD_KEYS).agg(F.sum("quantity").alias("books_counts")))


def daily_customer_books_from_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The gold rollup straight from raw orders, aggregating before the lookup join."""
    per_day = (orders.filter(F.col("quantity") > 0)
               .groupBy("customer_id", utc_day_start("order_timestamp").alias("order_date"))
               .agg(F.sum("quantity").alias("books_counts")))
    return (per_day.join(customer_names(customers), "customer_id", "inner")
            .select(*GOLD_KEYS, "books_counts"))


def gold_daily_customer_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many books each known customer bought each UTC day."""
    return daily_customer_books_from_orders(book_orders(spark, tables_dir),
                                            customer_accounts(spark, tables_dir))


DAILY_CUSTOMER_BOOKS_SQL = f"""
SELECT customer_id, f_name, l_name, order_date, CAST(sum(quantity) AS BIGINT) AS books_counts
FROM (
  SELECT o.customer_id,
         {_duck_json('c.profile', '$.first_name')} AS f_name,
         {_duck_json('c.profile', '$.last_name')} AS l_name,
         {_duck_day('o.order_timestamp')} AS order_date,
         o.quantity
  FROM book_orders o JOIN customer_accounts c ON o.customer_id = c.customer_id
  WHERE o.quantity > 0)
GROUP BY ALL
"""


# ---- cleaned orders (declarative pipeline silver) ---------------------------

VALID_ORDER_NUMBER = "valid_order_number"


def order_rules(action: str = DROP) -> list[Rule]:
    return [Rule(VALID_ORDER_NUMBER, F.col("order_id").isNotNull(), action)]


KNOWN_CUSTOMER_FLAG = "_known_customer"


def join_cleaned(orders: DataFrame, customers: DataFrame, with_match_flag: bool = False) -> DataFrame:
    """Raw orders left-joined to customers: names, country and a real timestamp.

    ``with_match_flag`` adds a boolean column telling whether a customer row
    matched (names can be NULL even for a known customer), for quality rules.
    """
    lookup = customer_names(customers, with_country=True).withColumn(
        KNOWN_CUSTOMER_FLAG, F.lit(True))
    flag = [F.coalesce(F.col(KNOWN_CUSTOMER_FLAG), F.lit(False)).alias(KNOWN_CUSTOMER_FLAG)] \
        if with_match_flag else []
    return (orders.join(lookup.hint("shuffle_hash"), "customer_id", "left")
            .select("order_id", "quantity", "customer_id", "f_name", "l_name",
                    epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
                    "books", "country", *flag))


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders: the left join, then the drop-mode order-number rule."""
    return keep_passing(join_cleaned(orders, customers), order_rules(DROP))


CLEANED_ORDERS_SQL = f"""
SELECT o.order_id, o.quantity, o.customer_id,
       {_duck_json('c.profile', '$.first_name')} AS f_name,
       {_duck_json('c.profile', '$.last_name')} AS l_name,
       {_duck_ts('o.order_timestamp')} AS order_timestamp,
       o.books,
       {_duck_json('c.profile', '$.address.country')} AS country
FROM book_orders o LEFT JOIN customer_accounts c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL
"""


def country_daily_books(cleaned: DataFrame, countries: list[str]) -> DataFrame:
    """Daily books per customer for customers of the given countries (exact text)."""
    return (cleaned.filter(F.col("country").isin(countries))
            .withColumn("order_date", utc_day_start(F.unix_seconds("order_timestamp")))
            .groupBy("country", *GOLD_KEYS).agg(F.sum("quantity").alias("books_counts")))


REPORT_COUNTRIES = ["China", "France"]


def country_daily_customer_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily books per customer in China and in France, from cleaned orders.

    Orders are aggregated per (customer, day) first; the country filter on
    the lookup side then keeps only the customers of those countries.
    """
    orders = book_orders(spark, tables_dir).filter(F.col("order_id").isNotNull())
    per_day = (orders.groupBy("customer_id", utc_day_start("order_timestamp").alias("order_date"))
               .agg(F.sum("quantity").alias("books_counts")))
    lookup = (customer_names(customer_accounts(spark, tables_dir), with_country=True)
              .filter(F.col("country").isin(REPORT_COUNTRIES)))
    return per_day.join(lookup, "customer_id", "inner").select(
        "country", *GOLD_KEYS, "books_counts")


COUNTRY_DAILY_BOOKS_SQL = f"""
SELECT country, customer_id, f_name, l_name, order_date, CAST(sum(quantity) AS BIGINT) AS books_counts
FROM (
  SELECT {_duck_json('c.profile', '$.address.country')} AS country,
         o.customer_id,
         {_duck_json('c.profile', '$.first_name')} AS f_name,
         {_duck_json('c.profile', '$.last_name')} AS l_name,
         {_duck_day('o.order_timestamp')} AS order_date,
         o.quantity
  FROM book_orders o LEFT JOIN customer_accounts c ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL)
WHERE country IN ('China', 'France')
GROUP BY ALL
"""


# ---- quality checks ---------------------------------------------------------

def order_quality_rules(action: str = WARN) -> list[Rule]:
    """The cleaned-order rules, over rows of ``join_cleaned(..., with_match_flag=True)``."""
    return [
        Rule(VALID_ORDER_NUMBER, F.col("order_id").isNotNull(), action),
        Rule("known_customer", F.col(KNOWN_CUSTOMER_FLAG), action),
        Rule("positive_quantity", F.col("quantity") > 0, action),
    ]


def quality_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warn-mode counts of the cleaned-order rules over every order row, in one pass."""
    rows = join_cleaned(book_orders(spark, tables_dir), customer_accounts(spark, tables_dir),
                        with_match_flag=True)
    return rule_counts(rows, order_quality_rules())


QUALITY_RULE_COUNTS_SQL = """
WITH j AS (
  SELECT o.order_id, o.quantity, c.customer_id IS NOT NULL AS known
  FROM book_orders o LEFT JOIN customer_accounts c ON o.customer_id = c.customer_id)
SELECT 'valid_order_number' AS rule, CAST(count(*) FILTER (WHERE order_id IS NOT NULL) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failed FROM j
UNION ALL
SELECT 'known_customer', CAST(count(*) FILTER (WHERE known) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) FROM j
UNION ALL
SELECT 'positive_quantity', CAST(count(*) FILTER (WHERE coalesce(quantity > 0, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS BIGINT) FROM j
"""


# ---- order shapes -------------------------------------------------------------

def orders_exploded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line next to its order and customer."""
    return book_orders(spark, tables_dir).select(
        "order_id", "customer_id", F.explode("books").alias("book"))


EXPLODED_LINES_SQL = """
SELECT order_id, customer_id, unnest(books) AS book FROM book_orders
"""


def orders_multiple_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a line of two or more copies, keeping just those lines."""
    return (book_orders(spark, tables_dir)
            .select("order_id", lines_with_min_copies("books", 2).alias("multiple_copies"))
            .filter(F.size("multiple_copies") > 0))


MULTIPLE_COPIES_SQL = """
SELECT order_id, multiple_copies FROM (
  SELECT order_id, list_filter(books, lambda x: x.quantity >= 2) AS multiple_copies FROM book_orders)
WHERE len(multiple_copies) > 0
"""


def orders_discounted_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's line subtotals after a 20 percent discount, truncated to whole numbers."""
    return book_orders(spark, tables_dir).select(
        "order_id", "books", discounted_subtotals("books", "0.8").alias("subtotal_after_discount"))


DISCOUNTED_SUBTOTALS_SQL = """
SELECT order_id, books,
       list_transform(books, lambda x: CAST(trunc(x.subtotal * 0.8) AS INTEGER)) AS subtotal_after_discount
FROM book_orders
"""


PREVIEW_ROWS = 20


def orders_limit_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any n order rows (a preview; which rows is not defined)."""
    return book_orders(spark, tables_dir).limit(n)


# ---- set operations on two loads --------------------------------------------

def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in either input, by position, duplicates removed (UNION)."""
    return a.union(b).distinct()


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs (INTERSECT)."""
    return a.intersect(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b`` (EXCEPT / MINUS)."""
    return a.subtract(b)


def order_rows(df: DataFrame) -> DataFrame:
    return df.select(*ORDER_COLUMNS)
