"""File scans over small files the test writes."""

from pyspark.sql import functions as F

from lakeshelf.session import workspace
from lakeshelf.sources.files import (
    append_csv, file_inventory, scan_binary, scan_csv_raw, scan_csv_typed, scan_json, scan_text,
    with_source_file, write_csv)
from lakeshelf.sources.tables import BOOK_SCHEMA

# Books made up for the test: a title with ';', a trailing blank, NULL fields.
BOOKS = [("B1", "Alpha; Beta", "Ann", "Fiction ", 10.5), ("B2", "Gamma", None, "CS", None),
         ("B3", "Delta", "Bo", "CS", 3.0)]


def test_json_scan_of_folder_glob_and_file(spark):
    folder = f"{workspace(spark, 'json_scan')}/customers"
    df = spark.createDataFrame([("C1", None, "p1"), ("C2", "b@x.org", "p2")],
                               "customer_id STRING, email STRING, profile STRING")
    df.repartition(2).write.json(folder)
    whole = scan_json(spark, folder)
    assert sorted(whole.columns) == ["customer_id", "email", "profile"]
    assert whole.count() == 2
    assert scan_json(spark, f"{folder}/part-*").count() == 2
    one = [r.path for r in scan_binary(spark, folder, glob="*.json").collect()][0]
    assert scan_json(spark, one).count() >= 1


def test_typed_and_raw_csv(spark):
    folder = f"{workspace(spark, 'csv_scan')}/books"
    write_csv(spark.createDataFrame(BOOKS, BOOK_SCHEMA), folder)
    typed = scan_csv_typed(spark, folder, BOOK_SCHEMA)
    assert sorted(tuple(r) for r in typed.collect()) == sorted(BOOKS)
    raw = scan_csv_raw(spark, folder)
    assert raw.columns[0] == "_c0"
    assert "book_id;title;author;category;price" in {r._c0 for r in raw.collect()}
    append_csv(spark.createDataFrame([("B4", "Eps", "Cy", "CS", 1.0)], BOOK_SCHEMA), folder)
    assert scan_csv_typed(spark, folder, BOOK_SCHEMA).count() == 4


def test_text_binary_inventory_and_source_tags(spark):
    ws = workspace(spark, "text_scan")
    spark.createDataFrame([("line one",), ("line two",)], "value STRING").coalesce(1) \
        .write.text(f"{ws}/nested/a")
    spark.createDataFrame([(1,), (2,), (3,)], "n INT").coalesce(1).write.parquet(f"{ws}/nested/b")
    assert sorted(r.value for r in scan_text(spark, f"{ws}/nested/a").collect()) == [
        "line one", "line two"]
    listing = file_inventory(spark, f"{ws}/nested")
    assert listing.columns == ["path", "length", "modification_time"]
    assert listing.count() == 2
    files = scan_binary(spark, f"{ws}/nested/a", glob="*.txt").collect()
    assert len(files) == 1 and files[0].length == len(files[0].content)
    tagged = with_source_file(spark.read.parquet(f"{ws}/nested/b"))
    lookup = spark.createDataFrame([(1, "x"), (3, "y")], "n INT, tag STRING")
    joined = tagged.join(lookup, "n").select("file_path").distinct().collect()
    assert len(joined) == 1 and "/nested/b/" in joined[0].file_path
    assert tagged.filter(F.col("file_path").isNull()).count() == 0
