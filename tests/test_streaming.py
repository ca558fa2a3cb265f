"""Streams over files the test writes: restarts, replays, and stream-equals-batch."""

import datetime as dt

import pytest
from compare import bag as rows_bag
from lakeshelf.plans.books import current_books
from lakeshelf.plans.orders import daily_customer_books_from_orders
from lakeshelf.session import workspace
from lakeshelf.sources.tables import ORDER_SCHEMA
from lakeshelf.streaming import hops
from lakeshelf.streaming.io import append_files, append_versions, file_stream
from lakeshelf.tables.versioned import VersionedTable

CUSTOMERS = "customer_id STRING, email STRING, profile STRING, updated STRING"


def orders_rows(start, n, customer="C1", day=0):
    # Orders made up for the test: one book line each.
    return [(f"{start + i:06d}", 1_700_000_000 + day * 86400 + i, customer, 2,
             [("B1", 2, 10)]) for i in range(n)]


def bag(df):
    return rows_bag(df.collect())


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame([
        ("C1", "a@x.com", '{"first_name":"Ann","last_name":"Lee","address":{"country":"France"}}', "t"),
        ("C2", None, '{"first_name":"Bo"', "t"),
    ], CUSTOMERS)


def land(spark, folder, rows):
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_multi_hop_restart_equals_batch(spark, customers):
    ws = workspace(spark, "hops_test")
    landing, bronze, silver = f"{ws}/landing", f"{ws}/bronze", f"{ws}/silver"
    gold = VersionedTable(spark, f"{ws}/gold")
    batches = [orders_rows(0, 5), orders_rows(100, 3, "C2", day=1) + orders_rows(200, 2, day=-3),
               []]
    for rows in batches:
        if rows:
            land(spark, landing, rows)
        hops.ingest_files(spark, landing, bronze, f"{ws}/ck/bronze", f"{ws}/schema",
                          with_lineage=True)
        hops.silver_hop(spark, bronze, customers, silver, f"{ws}/ck/silver")
        hops.gold_hop(spark, silver, gold, f"{ws}/ck/gold")
    all_orders = spark.createDataFrame(batches[0] + batches[1], ORDER_SCHEMA)
    assert spark.read.parquet(bronze).count() == 10
    expected = daily_customer_books_from_orders(all_orders, customers)
    assert bag(gold.read()) == bag(expected.select(*gold.read().columns))
    versions_before = gold.latest_version()
    hops.gold_hop(spark, silver, gold, f"{ws}/ck/gold")
    assert gold.latest_version() == versions_before  # rerun without input changes nothing


def test_ingest_reloads_after_progress_is_removed(spark, tmp_path):
    ws = workspace(spark, "autoload_test")
    table, checkpoint = VersionedTable(spark, f"{ws}/out"), tmp_path / "checkpoint"
    land(spark, f"{ws}/landing", orders_rows(0, 4))
    for _ in range(2):
        hops.ingest_files(spark, f"{ws}/landing", table, str(checkpoint), f"{ws}/schema")
        assert table.read().count() == 4
    # Without its progress record the job loads every file again, new ones included.
    checkpoint.rename(tmp_path / "removed")
    land(spark, f"{ws}/landing", orders_rows(10, 1))
    hops.ingest_files(spark, f"{ws}/landing", table, str(checkpoint), f"{ws}/schema")
    assert table.read().count() == 9


CHANGES = "book_id STRING, title STRING, author STRING, category STRING, price DOUBLE, " \
          "row_status STRING, row_time TIMESTAMP"


def test_change_feed_in_batches_equals_batch(spark):
    ws = workspace(spark, "cdc_test")
    t = dt.datetime(2025, 1, 1)
    rows = [("B1", "a", "Au", "CS", 1.0, "INSERT", t),
            ("B2", "b", "Au", "CS", 2.0, "INSERT", t),
            ("B1", None, None, None, None, "DELETE", t + dt.timedelta(hours=2)),
            ("B1", "late", "Au", "CS", 1.5, "UPDATE", t + dt.timedelta(hours=1)),
            ("B2", "b2", "Bo", "CS", 2.5, "UPDATE", t + dt.timedelta(hours=3)),
            ("B3", "c", None, "CS", 3.0, "INSERT", t + dt.timedelta(hours=1))]
    state = VersionedTable(spark, f"{ws}/state")
    for part in (rows[:3], rows[3:], rows[:2]):  # the last batch replays older changes
        spark.createDataFrame(part, CHANGES).write.mode("append").parquet(f"{ws}/feed")
        stream = file_stream(spark, f"{ws}/feed", "parquet", CHANGES)
        live = hops.books_silver(spark, stream, state, f"{ws}/ck")
    expected = current_books(spark.createDataFrame(rows, CHANGES))
    assert bag(live) == bag(expected)


def test_new_checkpoint_at_the_same_path_loads_everything_again(spark, tmp_path):
    table = VersionedTable(spark, workspace(spark, "restarted"))
    table.create(spark.range(0).schema)
    spark.range(3).write.parquet(f"{tmp_path}/landing")
    for attempt in ("a", "b"):
        checkpoint = tmp_path / "checkpoint"
        append_versions(file_stream(spark, f"{tmp_path}/landing", "parquet", "id long"), table, str(checkpoint))
        checkpoint.rename(tmp_path / attempt)
    assert table.read().count() == 6


def test_state_is_folded_when_it_has_doubled(spark):
    ws = workspace(spark, "cdc_folds")
    t = dt.datetime(2025, 1, 1)
    state = VersionedTable(spark, f"{ws}/state")
    for hour in range(5):
        rows = [(b, f"{b} at {hour}", "Au", "CS", 1.0, "UPDATE", t + dt.timedelta(hours=hour)) for b in ("B1", "B2")]
        spark.createDataFrame(rows, CHANGES).write.mode("append").parquet(f"{ws}/feed")
        live = hops.books_silver(spark, file_stream(spark, f"{ws}/feed", "parquet", CHANGES), state, f"{ws}/ck")
        assert state.num_rows() <= 4
    assert sorted((r.book_id, r.title) for r in live.collect()) == [("B1", "B1 at 4"), ("B2", "B2 at 4")]


def test_a_sink_folder_refuses_another_checkpoint(spark):
    ws = workspace(spark, "sink_folder")
    land(spark, f"{ws}/landing", orders_rows(0, 2))
    stream = file_stream(spark, f"{ws}/landing", "parquet", ORDER_SCHEMA)
    append_files(stream, f"{ws}/out", f"{ws}/first")
    with pytest.raises(ValueError, match="another checkpoint"):
        append_files(stream, f"{ws}/out", f"{ws}/second")
