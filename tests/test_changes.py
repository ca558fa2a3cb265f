"""Row-level changes and merges on small hand-built tables."""

import pytest
from pyspark.sql import functions as F

from lakeshelf.operators.changes import (
    MergeConflictError, delete_where, merge_insert_only, merge_update_insert, update_where)

EMP = "id INT, name STRING, salary DOUBLE"


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_update_sees_old_row_and_skips_null_predicate(spark):
    df = spark.createDataFrame([(1, "Adam", 10.0), (2, "Bob", 20.0), (3, None, 30.0)], EMP)
    out = update_where(df, F.col("name").startswith("A"),
                       {"salary": F.col("salary") + 100, "name": F.lit("X")})
    assert rows(out) == [(1, "X", 110.0), (2, "Bob", 20.0), (3, None, 30.0)]


def test_update_can_swap_columns(spark):
    df = spark.createDataFrame([("a", "b")], "x STRING, y STRING")
    out = update_where(df, F.lit(True), {"x": F.col("y"), "y": F.col("x")})
    assert rows(out) == [("b", "a")]


def test_update_casts_to_column_type(spark):
    df = spark.createDataFrame([(1, 5)], "id INT, n INT")
    out = update_where(df, F.lit(True), {"n": F.lit(5.9)})
    assert out.schema["n"].dataType.simpleString() == "int"
    assert rows(out) == [(1, 5)]


def test_delete_keeps_null_predicate_rows_and_schema(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (2, None, 1.0), (2, None, 1.0)], EMP)
    out = delete_where(df, F.col("name") == "a")
    assert rows(out) == [(2, None, 1.0), (2, None, 1.0)]
    empty = delete_where(df, F.lit(True))
    assert empty.count() == 0 and empty.schema == df.schema


BOOKS = "book_id STRING, title STRING, category STRING"


def test_insert_only_merge_is_idempotent_and_keeps_copies(spark):
    target = spark.createDataFrame([("B1", "T1", "CS"), ("B2", "T2", "Fiction")], BOOKS)
    source = spark.createDataFrame([
        ("B1", "T1", "CS"),          # same id and title: not inserted
        ("B1", "T1 new", "CS"),      # same id, other title: inserted
        ("B3", "T3", "CS"), ("B3", "T3", "CS"),  # repeated line: inserted twice
        ("B4", "T4", "Fiction"),     # fails the condition
        (None, "T5", "CS"),          # not in the target: inserted
    ], BOOKS)
    cond = F.col("category") == "CS"
    once = merge_insert_only(target, source, ["book_id", "title"], cond)
    assert once.count() == 2 + 4
    assert sorted(r.title for r in once.filter(F.col("book_id") == "B3").collect()) == ["T3", "T3"]
    twice = merge_insert_only(once, source, ["book_id", "title"], cond)
    assert twice.count() == once.count()


CUST = "customer_id STRING, email STRING, profile STRING, updated STRING"


def fill_missing(target, source):
    cond = F.col("t.email").isNull() & F.col("s.email").isNotNull()
    return merge_update_insert(target, source, "customer_id", cond, ["email", "updated"])


def test_merge_fills_missing_email_and_inserts_new(spark):
    target = spark.createDataFrame([
        ("C1", None, "p1", "2024"), ("C2", "old@x.com", "p2", "2024"), ("C3", None, "p3", "2024")],
        CUST)
    source = spark.createDataFrame([
        ("C1", "new@x.com", "q1", "2025"), ("C1", "new@x.com", "q1", "2025"),  # exact repeat
        ("C2", "other@x.com", "q2", "2025"),  # target has an email: unchanged
        ("C3", None, "q3", "2025"),            # source email NULL: unchanged
        ("C9", "c9@x.com", "q9", "2025"),      # new customer
        (None, "anon@x.com", "q0", "2025"),    # NULL key: inserted
    ], CUST)
    out = rows(fill_missing(target, source))
    assert out == sorted([
        ("C1", "new@x.com", "p1", "2025"), ("C2", "old@x.com", "p2", "2024"),
        ("C3", None, "p3", "2024"), ("C9", "c9@x.com", "q9", "2025"),
        (None, "anon@x.com", "q0", "2025")], key=_key)


def test_merge_inserts_duplicate_unmatched_keys(spark):
    target = spark.createDataFrame([("C1", "a@x.com", "p", "1")], CUST)
    source = spark.createDataFrame([("C7", "x@x.com", "p", "2"), ("C7", "y@x.com", "p", "3")], CUST)
    assert fill_missing(target, source).filter(F.col("customer_id") == "C7").count() == 2


def test_merge_conflict_raises(spark):
    target = spark.createDataFrame([("C1", None, "p", "1")], CUST)
    source = spark.createDataFrame([("C1", "a@x.com", "p", "2"), ("C1", "b@x.com", "p", "3")], CUST)
    with pytest.raises(MergeConflictError):
        fill_missing(target, source)
