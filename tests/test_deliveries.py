"""Incremental counts, drifting schemas and two-key clustering, on rows made up for the tests."""

import datetime as dt
import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans.books import author_book_counts, current_books
from lakeshelf.plans.versions import orders_two_key_clustering
from lakeshelf.session import workspace
from lakeshelf.streaming.author_counts import AuthorCounts
from lakeshelf.streaming.drift import drift_report, ingest_drifting_files
from lakeshelf.streaming.io import file_stream
from lakeshelf.tables.versioned import VersionedTable

FEED = "book_id STRING, title STRING, author STRING, category STRING, price DOUBLE, row_status STRING, " \
       "row_time TIMESTAMP, source_file STRING"


@pytest.mark.parametrize("per_run", [1, 3])
def test_author_counts_follow_each_delivery(spark, per_run):
    rng, start = random.Random(6), dt.datetime(2025, 1, 1)
    rows = [(rng.choice([None, *(f"B{i}" for i in range(12))]), "t", rng.choice(["Ann", "Bo", None]), "c", 1.0,
             rng.choice(["INSERT", "UPDATE", "DELETE"]), start + dt.timedelta(hours=rng.randint(0, 40)), f"feed/{n}.json")
            for n in range(8, 14) for _ in range(9)]
    ws, counts, expected = workspace(spark, "author_counts_test"), Counter(), []
    for n in range(8, 14):
        books = current_books(spark.createDataFrame([r for r in rows if int(r[-1][5:-5]) <= n], FEED))
        after = Counter({r.author: r.books_count for r in author_book_counts(books).collect()})
        expected += [(f"feed/{n}.json", a, counts[a], after[a]) for a in counts | after if counts[a] != after[a]]
        counts = after
    for first in range(8, 14, per_run):
        landed = [r for r in rows if first <= int(r[-1][5:-5]) < first + per_run]
        spark.createDataFrame(landed, FEED).coalesce(1).write.mode("append").parquet(f"{ws}/landing")
        for _ in range(2):  # the second run finds no new file
            kept = AuthorCounts(spark, f"{ws}/kept")
            kept.take_in(file_stream(spark, f"{ws}/landing", "parquet", FEED))
    assert Counter(tuple(r) for r in kept.changes.read().collect()) == Counter(expected)
    assert {r.author: r.books_count for r in kept.counts.read().collect()} == {a: n for a, n in counts.items() if n}


def test_values_that_the_stored_schema_cannot_hold_are_rescued(spark, tmp_path):
    ws = workspace(spark, "drift_test")
    table = VersionedTable(spark, f"{ws}/table")
    files = [[{"a": 1, "b": "x", "c": [{"d": 1}]}], [{"a": "two", "b": None, "e": {"f": [1, 2]}}, {"b": 5}, {}], ["not json"]]
    for n, lines in enumerate(files):
        (tmp_path / f"{n}.json").write_text("\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines) + "\n\n")
        for _ in range(2):
            ingest_drifting_files(spark, str(tmp_path), table, f"{ws}/checkpoint", f"{ws}/schema")
    found = Counter((r.source_file[-6:], r.a, r.b, json.dumps(r.rescued and {x.field: x.value for x in r.rescued}))
                    for r in table.read().collect())
    assert found == Counter([
        ("0.json", 1, "x", "null"), ("1.json", None, None, '{"a": "two", "e": "{\\"f\\":[1,2]}"}'), ("1.json", None, "5", "null"),
        ("1.json", None, None, "null"), ("2.json", None, None, '{"_line": "not json"}')])
    assert {(r.source_file[-6:], r.field, r["values"]) for r in drift_report(table.read()).collect()} == {
        ("1.json", "a", 1), ("1.json", "e", 1), ("2.json", "_line", 1)}


def test_both_lookups_read_few_files(spark, sf001):
    found = orders_two_key_clustering(spark, sf001).collect()
    orders = spark.read.parquet(f"{sf001}/book_orders.parquet")
    customers = {r.customer_id: r["count"] for r in orders.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect()}
    by_key = {key: {r.lookup_value: r for r in found if r.lookup_key == key} for key in ("customer_id", "order_day")}
    assert {c: r.rows for c, r in by_key["customer_id"].items()} == customers
    days = orders.groupBy(F.date_from_unix_date(F.floor(F.col("order_timestamp") / 86400).cast("int")).cast("string").alias("d")).count()
    assert {d: r.rows for d, r in by_key["order_day"].items()} == {r.d: r["count"] for r in days.collect()}
    total, rows = found[0].files_total, sum(customers.values())
    assert total >= 64
    for r in found:
        hot = r.lookup_key == "customer_id" and r.rows > rows / 100
        assert 1 <= r.files_read and (hot or r.files_read <= 4 * math.sqrt(total))
