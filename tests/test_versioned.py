"""Versioned tables: the version story, restore, compaction, clustering and expiry."""

import math

import pytest
from compare import bag as rows_bag
from pyspark.sql import functions as F

from lakeshelf.operators.changes import MergeConflictError
from lakeshelf.plans import versions
from lakeshelf.plans.loads import write_orders
from lakeshelf.session import workspace
from lakeshelf.sources.tables import ORDER_SCHEMA, book_catalog, book_orders
from lakeshelf.tables.catalog import create_schema
from lakeshelf.tables.versioned import SchemaMismatch, VersionedTable, VersionNotFound

EMP = "id INT, name STRING, salary DOUBLE"
# Six employees made up for the test; two names start with 'A'.
EMPLOYEES = [(1, "Ada", 1000.0), (2, "Ben", 2000.0), (3, "Cal", 1500.5),
             (4, "Dee", 2500.0), (5, "Alf", 1200.25), (6, "Eve", 3000.0)]


def bag(df):
    return rows_bag(df.collect())


def total(df):
    return df.agg(F.sum("salary")).first()[0]


def test_employee_version_story(spark):
    t = VersionedTable(spark, workspace(spark, "employees"))
    t.create(spark.createDataFrame([], EMP).schema)
    t.append(spark.createDataFrame(EMPLOYEES, EMP))
    t.update(F.col("name").startswith("A"), {"salary": F.col("salary") + 100})
    t.delete(F.lit(True))
    t.restore(2)
    t.compact(1024, cluster_by=["id"])
    assert [r.operation for r in t.history().orderBy("version").collect()] == [
        "CREATE", "WRITE", "UPDATE", "DELETE", "RESTORE", "OPTIMIZE"]
    assert t.read(0).count() == 0 and total(t.read(0)) is None
    assert total(t.read(1)) == pytest.approx(11200.75)
    assert total(t.read(2)) == pytest.approx(11400.75)
    assert t.read(3).count() == 0
    assert bag(t.read(4)) == bag(t.read(2)) == bag(t.read())
    with pytest.raises(VersionNotFound):
        t.read(9)
    with pytest.raises(ValueError):
        t.expire(0)
    expired = t.expire(0, allow_short_retention=True).collect()
    assert expired and all("/data/" in r.path and r.removed for r in expired)
    assert total(t.read()) == pytest.approx(11400.75)
    with pytest.raises(VersionNotFound):
        t.read(1)


def test_history_times_increase(spark, sf0001):
    t = versions.catalog_version_story(spark, sf0001)
    hist = t.history().orderBy("version").collect()
    n = book_catalog(spark, sf0001).count()
    assert [r.rows_written for r in hist] == [0, n, n, 0, n, n]
    times = [r.written_at for r in hist]
    assert times == sorted(times) and len(set(times)) == len(times)


def test_schema_is_enforced_on_overwrite(spark):
    t = VersionedTable(spark, workspace(spark, "enforce"))
    t.create(spark.createDataFrame(EMPLOYEES, EMP))
    with pytest.raises(SchemaMismatch):
        t.overwrite(spark.createDataFrame(EMPLOYEES, EMP).withColumn("extra", F.lit(1)))
    assert t.latest_version() == 0 and t.read().count() == 6


def test_each_successful_write_of_orders_is_one_version(spark):
    ws = workspace(spark, "order_writes")
    for name, n in (("orders", 3), ("new", 2)):
        spark.createDataFrame([(f"{name}{i}", i, None, 1, []) for i in range(n)], ORDER_SCHEMA).write.parquet(f"{ws}/{name}")
    table = write_orders(VersionedTable(spark, f"{ws}/table"), f"{ws}/orders", f"{ws}/new")
    assert [(r.version, r.operation, r.rows_written) for r in table.history().orderBy("version").collect()] == [
        (0, "CREATE TABLE AS SELECT", 3), (1, "CREATE OR REPLACE TABLE AS SELECT", 3), (2, "WRITE", 3), (3, "WRITE", 2)]
    assert table.read().count() == 5


def test_compaction_bounds_file_count_and_keeps_rows(spark, sf001):
    t = VersionedTable(spark, workspace(spark, "compact"))
    t.create(book_orders(spark, sf001).repartition(40))
    before = t.detail().first()
    assert before.num_files >= 20
    target = 64 * 1024
    t.compact(target)
    after = t.detail().first()
    assert after.num_files <= math.ceil(before.size_in_bytes / target) + 1
    assert bag(t.read()) == bag(t.read(0)) == bag(book_orders(spark, sf001))


def test_versions_store_ids_that_hardly_repeat_in_little_space(spark):
    ws = workspace(spark, "id_space")
    rows = spark.range(200_000, numPartitions=2).select(
        F.format_string("C%09d", F.pmod(F.xxhash64("id"), F.lit(10**9))).alias("customer_id"))
    rows.write.parquet(f"{ws}/plain", compression="snappy")
    plain = spark.read.format("binaryFile").load(f"{ws}/plain/*.parquet").agg(F.sum("length")).first()[0]
    t = VersionedTable(spark, f"{ws}/table")
    t.create(rows)
    assert t.detail().first().size_in_bytes < 0.7 * plain
    assert bag(t.read()) == bag(rows)


def test_clustering_limits_files_per_customer(spark, sf001):
    clustered = versions.cluster_orders_by_customer(spark, sf001)
    per_customer = (clustered.withColumn("f", F.col("_metadata.file_path"))
                    .groupBy("customer_id").agg(F.countDistinct("f").alias("files")))
    hot = (book_orders(spark, sf001).groupBy("customer_id").count()
           .orderBy(F.desc("count")).first().customer_id)
    worst = per_customer.filter(F.col("customer_id") != hot).agg(F.max("files")).first()[0]
    assert worst <= 2
    assert bag(clustered) == bag(book_orders(spark, sf001))


def test_zorder_narrows_files_in_every_column(spark):
    import random
    rng = random.Random(11)
    rows = [(rng.randint(0, 999), rng.randint(0, 999), i) for i in range(4000)]
    t = VersionedTable(spark, workspace(spark, "zorder"))
    t.create(spark.createDataFrame(rows, "x INT, y INT, id INT").repartition(8))
    t.compact(8 * 1024, zorder_by=["x", "y"])
    assert sorted(tuple(r) for r in t.read().collect()) == sorted(rows)
    def mean_span(df):
        spans = (df.withColumn("f", F.col("_metadata.file_path")).groupBy("f")
                 .agg((F.max("x") - F.min("x") + F.max("y") - F.min("y")).alias("s")).collect())
        return sum(r.s for r in spans) / len(spans), len(spans)

    before, _ = mean_span(t.read(0))
    after, files = mean_span(t.read())
    assert files > 4
    # Randomly placed rows make every file span nearly the whole range of both columns;
    # Z-ordered files each cover a much smaller box.
    assert after < 0.75 * before


def test_changes_and_merges_publish_whole_versions(spark):
    t = VersionedTable(spark, workspace(spark, "changes"))
    t.create(spark.createDataFrame([(i, f"n{i}", float(i)) for i in range(400)], EMP))
    t.update(F.col("id") == 7, {"salary": F.lit(-1.0)})
    t.delete(F.col("id") >= 390)
    t.delete(F.col("id") == 100000)  # matches nothing
    got = {r.id: r.salary for r in t.read().collect()}
    assert len(got) == 390 and got[7] == -1.0 and got[8] == 8.0
    assert [h.rows_written for h in t.history().orderBy("version").collect()] == [400, 400, 390, 390]
    t.restore(0)
    t.append(spark.createDataFrame([(999, "late", 1.0)], EMP))
    assert t.read().count() == t.num_rows() == 401
    t.expire(0, allow_short_retention=True)
    assert t.read().count() == 401
    with pytest.raises(VersionNotFound):
        t.read(2)


def test_merge_conflicts_publish_nothing(spark):
    schema = "customer_id STRING, email STRING, profile STRING, updated STRING"
    # Customers made up for the test.
    target = [(f"C{i:03d}", None if i % 50 == 0 else f"c{i}@x.com", "p", "1") for i in range(200)]
    t = VersionedTable(spark, workspace(spark, "merges"))
    t.create(spark.createDataFrame(target, schema))
    updates = spark.createDataFrame([("C000", "new@x.com", "q", "2"),   # fills a missing email
                                     ("C001", "other@x.com", "q", "2"),  # has one: unchanged
                                     ("C900", "n@x.com", "q", "2")],     # new customer
                                    schema)
    cond = F.col("t.email").isNull() & F.col("s.email").isNotNull()
    t.merge_upsert(updates, "customer_id", cond, ["email", "updated"])
    rows = {r.customer_id: (r.email, r.updated) for r in t.read().collect()}
    assert len(rows) == 201 and rows["C000"] == ("new@x.com", "2")
    assert rows["C001"] == ("c1@x.com", "1") and rows["C900"] == ("n@x.com", "2")
    clash = spark.createDataFrame([("C050", "a@x.com", "q", "3"), ("C050", "b@x.com", "q", "3")], schema)
    with pytest.raises(MergeConflictError):
        t.merge_upsert(clash, "customer_id", cond, ["email", "updated"])
    assert t.latest_version() == 1
    books = VersionedTable(spark, workspace(spark, "insert_only"))
    books.create(spark.createDataFrame([("B1", "T1")], "book_id STRING, title STRING"))
    src = spark.createDataFrame([("B1", "T1"), ("B2", "T2"), ("B2", "T2")], "book_id STRING, title STRING")
    for _ in range(2):
        books.insert_only(src, ["book_id", "title"])
    assert sorted(tuple(r) for r in books.read().collect()) == [("B1", "T1"), ("B2", "T2"), ("B2", "T2")]


def test_append_after_an_interrupted_write_publishes_its_own_rows(spark):
    table = VersionedTable(spark, workspace(spark, "interrupted"))
    table.create(spark.range(3))
    # A write that died before its audit row.
    spark.range(90, 99).write.parquet(f"{table.data_dir}/000000000001-dead")
    table.append(spark.range(10, 12))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 10, 11]
    later = VersionedTable(spark, table.path)
    later.overwrite(spark.range(1))
    listed = later.expire(0, allow_short_retention=True).collect()
    # Files of other runs, the dead write's among them, are reported and left alone.
    assert any("-dead/" in r.path for r in listed) and not any(r.removed for r in listed)
    assert table.read(1).count() == 5


def test_a_version_replaced_just_now_survives_expiry(spark):
    table = VersionedTable(spark, workspace(spark, "retained"))
    table.create(spark.range(3))
    long_ago = VersionedTable(spark, workspace(spark, "written_long_ago"))
    spark.range(3).write.parquet(f"{long_ago.data_dir}/{table.history().first().folder}")
    table.history().withColumn("written_at", F.lit("2001-01-01").cast("timestamp")).write.parquet(long_ago.audit_dir)
    long_ago.overwrite(spark.range(5))
    assert long_ago.expire().count() == 0
    assert long_ago.read(0).count() == 3


def test_a_name_reads_the_newest_version_from_any_session(spark):
    schema = create_schema(spark, workspace(spark, "names"))
    table = VersionedTable(spark, workspace(spark, "named"), f"{schema}.people")
    table.create(spark.createDataFrame([], EMP).schema, comment="Everybody's pay")
    other = spark.newSession()
    assert other.table(f"{schema}.people").count() == 0
    table.insert_values(EMPLOYEES)
    table.insert_values([(7, "Flo", None)])
    assert other.sql(f"SELECT count(*), sum(salary) FROM {schema}.people").first() == (7, 11200.75)
    table.delete(F.col("id") < 6)
    assert sorted(r.name for r in other.table(f"{schema}.people").collect()) == ["Eve", "Flo"]
    described = {r[0]: r[1] for r in other.sql(f"DESCRIBE TABLE EXTENDED {schema}.people").collect()}
    assert described["Comment"] == "Everybody's pay"


def test_appends_add_one_audit_row_each(spark):
    table = VersionedTable(spark, workspace(spark, "appended"))
    table.create(spark.range(1))
    for _ in range(4):
        table.append(spark.range(1))
    assert [(r.version, r.base_version, r.num_rows) for r in table.history().orderBy("version").collect()] == [
        (v, 0, v + 1) for v in range(5)]
    assert VersionedTable(spark, table.path).latest_version() == 4 and table.read().count() == 5
    assert table.read(2).count() == 3
    table.create_view("appended_rows")
    assert spark.sql("SELECT count(*) FROM appended_rows").first()[0] == 5
