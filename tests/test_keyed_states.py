"""As-of joins, table differences, backfills and erasure, against plain versions on rows made up for the tests."""

import datetime as dt
import random

import pytest
from compare import assert_same
from compare import bag as rows_bag
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshelf.operators.as_of import as_of_join
from lakeshelf.operators.differences import apply_keyed_changes, keyed_changes
from lakeshelf.plans import books, trends
from lakeshelf.plans.orders import daily_customer_books, enrich_silver
from lakeshelf.session import workspace
from lakeshelf.sources.tables import ORDER_SCHEMA, book_orders, customer_accounts
from lakeshelf.streaming import hops
from lakeshelf.streaming.io import file_stream
from lakeshelf.tables.versioned import VersionedTable

START = dt.datetime(2025, 3, 1)


def bag(df):
    return rows_bag(df.collect())


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 10**7])
def test_each_row_gets_the_last_event_of_its_key(spark, bucket_seconds):
    rng = random.Random(4)

    def moment():
        return START + dt.timedelta(seconds=rng.randint(0, 20_000))
    events = {(rng.choice("abc"), moment()): i for i in range(80)}
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.choice([moment(), moment(), None])) for i in range(300)]
    rows += [(300 + i, *at) for i, at in enumerate(events)] + [rows[0]]  # at the very time of an event; a repeated row
    found = as_of_join(
        spark.createDataFrame(rows, "id int, k string, at timestamp").repartition(3),
        spark.createDataFrame([(*at, i) for at, i in events.items()], "k string, at timestamp, n int"), "k", "at", "event",
        bucket_seconds)

    def last(key, at):
        past = [t for k, t in events if k == key and at is not None and t <= at]
        return (max(past), events[key, max(past)]) if past else None
    assert bag(found) == rows_bag([(*r, last(*r[1:])) for r in rows])


def test_lines_with_the_book_of_their_day(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(books.order_lines_book_as_of(spark, folder), books.LINES_BOOK_AS_OF_SQL, folder)


def test_changes_turn_the_old_table_into_the_new_one(spark):
    rng, schema = random.Random(5), "k int, a string, b double"

    def state():
        return spark.createDataFrame([(k, rng.choice([None, "x", "y"]), rng.choice([None, 1.0, float("nan")]))
                                      for k in range(60) if rng.random() < 0.7], schema)
    old, new = state(), state()
    changes = keyed_changes(old, new, "k", ["a", "b"])
    assert bag(apply_keyed_changes(old, changes, "k", ["a", "b"])) == bag(new)
    before, after = ({r.k: str(r) for r in t.collect()} for t in (old, new))
    assert {r.k: r.change for r in changes.collect()} == {
        k: "insert" if k not in before else "delete" if k not in after else "update"
        for k in before | after if before.get(k) != after.get(k)}
    assert keyed_changes(new, new, "k", ["a", "b"]).isEmpty()


def test_parked_orders_join_silver_once(spark):
    ws = workspace(spark, "backfill_test")
    silver, parked = VersionedTable(spark, f"{ws}/silver"), VersionedTable(spark, f"{ws}/parked")
    schema = "customer_id STRING, email STRING, profile STRING, updated STRING"
    known = spark.createDataFrame([("C1", None, '{"first_name":"Ann"}', "1")], schema)
    new = spark.createDataFrame([("C2", "a", '{"first_name":"Old"}', "1"), ("C2", None, '{"first_name":"Bo"}', "2"),
                                 ("C1", None, '{"first_name":"Zoe"}', "2"), (None, None, None, "3")], schema)
    for day in range(2):
        orders = [(f"{day}{c}{n}", 1_700_000_000, c, n, []) for c in ("C1", "C2", "C3", None) for n in (0, 1, 1)]
        spark.createDataFrame(orders, ORDER_SCHEMA).write.mode("append").parquet(f"{ws}/landing")
        hops.silver_parking_hop(file_stream(spark, f"{ws}/landing", "parquet", ORDER_SCHEMA), known, silver, parked, f"{ws}/ck")
        for _ in range(2):
            hops.backfill_silver(silver, parked, new)
            names = sorted(r.f_name for r in silver.read().collect())
            assert names == ["Ann"] * 2 * (day + 1) + ["Bo"] * 2 * (day + 1)
    assert {r.customer_id for r in parked.read().collect()} == {"C3"}


@pytest.mark.parametrize("most, join", [(1, "BroadcastHashJoin"), (0, "ShuffledHashJoin")])
def test_orders_are_parked_without_another_shuffle_if_few_customers_are_unknown(spark, monkeypatch, most, join):
    ws = workspace(spark, "parking")
    silver, parked, plans = VersionedTable(spark, f"{ws}/silver"), VersionedTable(spark, f"{ws}/parked"), []
    parked.create(ORDER_SCHEMA)
    append = parked.append

    def noted(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return append(rows, *args, **kwargs)

    monkeypatch.setattr(parked, "append", noted)
    monkeypatch.setattr(hops, "BROADCAST_IDS", most)
    orders = [(str(n), 1_700_000_000, c, n, []) for c in ("C1", "C2", None) for n in (0, 1, 1)]
    spark.createDataFrame(orders, ORDER_SCHEMA).write.parquet(f"{ws}/landing")
    known = spark.createDataFrame([("C1", None, "{}", "1")], "customer_id STRING, email STRING, profile STRING, updated STRING")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        hops.silver_parking_hop(file_stream(spark, f"{ws}/landing", "parquet", ORDER_SCHEMA), known, silver, parked, f"{ws}/ck")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert f"{join} [customer_id" in plans[0].split("InMemoryRelation")[0]
    assert [r.customer_id for r in parked.read().collect()] == ["C2", "C2"]


@pytest.mark.parametrize("most, joins", [(1_000_000, 2), (0, 1)])
def test_unique_orders_are_compared_with_earlier_ones_only(spark, monkeypatch, most, joins):
    ws = workspace(spark, "unique")
    table, plans = VersionedTable(spark, f"{ws}/unique"), []
    append = table.append

    def noted(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation"))
        return append(rows, *args, **kwargs)

    monkeypatch.setattr(table, "append", noted)
    monkeypatch.setattr(hops, "BROADCAST_IDS", most)
    deliveries = [[("A", 9, "f/1.json"), ("A", 5, "f/2.json"), (None, 1, "f/1.json"), ("B", 7, "f/2.json"), ("B", 6, "f/2.json"),
                   ("B", 6, "f/2.json")],
                  [("A", 1, "f/3.json"), ("", 3, "f/3.json"), (None, 1, "f/3.json"), ("C", 2, "f/3.json"), ("C", 1, "f/4.json")]]
    schema = StructType([*ORDER_SCHEMA.fields, StructField("source_file", StringType())])
    for rows in deliveries:
        orders = [(order, at, None, 1, None, file) for order, at, file in rows]
        spark.createDataFrame(orders, schema).coalesce(1).write.mode("append").parquet(f"{ws}/landing")
        hops.unique_orders_hop(spark, file_stream(spark, f"{ws}/landing", "parquet", schema), table, f"{ws}/ck")
    assert sorted((r.order_id, r.order_timestamp, r.source_file) for r in table.read().collect()) == [
        ("", 3, "f/3.json"), ("A", 9, "f/1.json"), ("B", 6, "f/2.json"), ("C", 2, "f/3.json")]
    assert len(plans[0]) == 1 and "Join" not in plans[0][0]
    assert sum(part.count("Join ") for part in plans[1]) == joins


def test_an_interrupted_backfill_is_finished_without_repeats(spark, monkeypatch):
    ws = workspace(spark, "backfill_interrupted")
    silver, parked = VersionedTable(spark, f"{ws}/silver"), VersionedTable(spark, f"{ws}/parked")
    customers = spark.createDataFrame([("C2", "a", "{}", "1")], "customer_id STRING, email STRING, profile STRING, updated STRING")
    parked.create(spark.createDataFrame([("1", 1_700_000_000, "C2", 1, [])], ORDER_SCHEMA))
    silver.create(hops.enrich_silver(parked.read(), customers).schema)
    with monkeypatch.context() as patch:
        patch.setattr(parked, "overwrite", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            hops.backfill_silver(silver, parked, customers)
    hops.backfill_silver(silver, parked, customers)
    assert silver.read().count() == 1 and parked.read().isEmpty()


@pytest.mark.parametrize("name", ["customer_retention_cohorts", "book_price_change_effect", "customer_book_suggestions"])
def test_trends_match_their_sql(spark, sf0001, odd, name):
    sql = {"customer_retention_cohorts": trends.RETENTION_COHORTS_SQL, "book_price_change_effect": trends.PRICE_CHANGE_EFFECT_SQL,
           "customer_book_suggestions": trends.BOOK_SUGGESTIONS_SQL}[name]
    for folder in (sf0001, odd):
        assert_same(getattr(trends, name)(spark, folder), sql, folder)


def test_reconciliation_finds_lost_rows(spark, sf0001):
    bronze, customers = book_orders(spark, sf0001), customer_accounts(spark, sf0001)
    silver = enrich_silver(bronze, customers)
    report = hops.reconcile_hops(bronze, silver, daily_customer_books(silver), customers)
    assert report.agg(F.sum("rows")).first()[0] == bronze.count()
    with pytest.raises(hops.ReconciliationError, match="silver rows"):
        hops.reconcile_hops(bronze, silver.limit(5), daily_customer_books(silver), customers)
