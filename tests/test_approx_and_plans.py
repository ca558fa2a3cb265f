"""Approximate answers within their error promises, and plan shapes that scale."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeshelf.plans import analytics, orders, trends
from lakeshelf.sources.tables import book_catalog, book_orders, customer_accounts, table_path


def test_daily_distinct_customers_error(spark, sf001):
    got = {r.order_day: r.customers
           for r in analytics.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT CAST(make_timestamp(order_timestamp * 1000000) AS DATE) AS d,
               count(DISTINCT customer_id)
        FROM read_parquet('{table_path(sf001, "book_orders")}') GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    errors = sorted(abs(got[d] - exact[d]) / max(exact[d], 1) for d in exact)
    assert errors[-1] <= 0.10
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_category_quantiles_rank_error(spark, sf001):
    got = {r.category: (r.p50, r.p90)
           for r in analytics.approx_category_line_quantiles(spark, sf001).collect()}
    rows = duckdb.sql(f"""
        SELECT c.category, list(l.subtotal ORDER BY l.subtotal)
        FROM (SELECT unnest(books) AS l FROM read_parquet('{table_path(sf001, "book_orders")}')) o
        JOIN read_parquet('{table_path(sf001, "book_catalog")}') c ON o.l.book_id = c.book_id
        WHERE l.subtotal IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {c for c, _ in rows}
    for category, values in rows:
        n = len(values)
        for q, v in zip((0.5, 0.9), got[category]):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1


def quantities_pivot(spark, tables_dir):
    return analytics.book_quantities_pivot(book_orders(spark, tables_dir),
                                           book_catalog(spark, tables_dir))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    orders.gold_daily_customer_books, analytics.category_monthly_sales,
    analytics.top_books_per_category, analytics.book_copurchase_pairs,
    analytics.customer_lifetime_summary, analytics.duplicate_order_audit,
    analytics.orders_late_arrivals_report, quantities_pivot,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, query):
    text = plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize("join", [orders.enrich_silver, orders.join_cleaned])
def test_orders_get_their_names_without_a_sort(spark, sf001, join):
    text = plan(join(book_orders(spark, sf001), customer_accounts(spark, sf001)))
    assert "ShuffledHashJoin" in text and "Sort" not in text


def test_book_pairs_are_sorted_for_their_ranks_only(spark, sf001):
    pairs = spark.createDataFrame([("B1", "B2", 3)], "book_a STRING, book_b STRING, orders BIGINT")
    text = plan(trends.related_books(pairs, book_catalog(spark, sf001)))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_book_pairs_are_ranked_without_their_titles(spark, sf001, capsys):
    pairs = spark.createDataFrame([("B1", "B2", 3)], "book_a STRING, book_b STRING, orders BIGINT")
    trends.related_books(pairs, book_catalog(spark, sf001)).explain("formatted")
    sorts = [part for part in capsys.readouterr().out.split("\n\n") if ") Sort\n" in part]
    assert sorts and not any("title" in part for part in sorts)


def test_related_books_are_current_and_keep_missing_titles(spark):
    pairs = [("A", "B", 1), ("A", "C", 1), ("A", "D", 1), ("A", "gone", 9), ("B", "C", 2), ("", "A", 1)]
    books = [("A", "a"), ("B", None), ("C", "c"), ("D", "d"), (None, "no id")]
    found = trends.related_books(spark.createDataFrame(pairs, "book_a STRING, book_b STRING, orders BIGINT"),
                                 spark.createDataFrame(books, "book_id STRING, title STRING"), most=2)
    assert sorted(tuple(r) for r in found.select("book_id", "related", "orders", F.coalesce("title", F.lit("-"))).collect()) == [
        ("", "A", 1, "a"), ("A", "B", 1, "-"), ("A", "C", 1, "c"), ("B", "A", 1, "a"), ("B", "C", 2, "c"),
        ("C", "A", 1, "a"), ("C", "B", 2, "-"), ("D", "A", 1, "a"), ("gone", "A", 9, "a")]


def test_baskets_are_paired_in_all_partitions(spark, sf001):
    text = plan(analytics.book_copurchase_pairs(spark, sf001))
    number = spark.conf.get("spark.sql.shuffle.partitions")
    assert re.search(rf"Generate explode.*\n.*hashpartitioning\(basket\S+, weight\S+, {number}\), REPARTITION_BY_NUM", text)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(orders.gold_daily_customer_books(spark, sf001))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)" in text
    order_scan = [line for line in text.splitlines() if "book_orders" in line][0]
    assert "books" not in order_scan.split("ReadSchema:")[1]
