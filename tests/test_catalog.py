"""Catalog tables and views on small rows, and operations Spark must refuse."""

import pytest
from pyspark.errors import AnalysisException

from lakeshelf.session import workspace
from lakeshelf.sources.paths import path_exists
from lakeshelf.sources.tables import ORDER_SCHEMA
from lakeshelf.streaming.io import file_stream
from lakeshelf.tables.catalog import (
    create_schema, create_views, describe_schema, save_external, save_managed, table_location,
    view_scopes)

# Smartphones made up for the test.
PHONES = [(1, "P1", "Acme", 2019), (2, "P2", "Acme", 2021), (3, "Q1", "Bolt", 2022),
          (4, "Q2", "Bolt", 2018), (5, "R1", "Cord", 2023)]
PHONE_SCHEMA = "id INT, name STRING, brand STRING, year INT"


def test_managed_and_external_drops(spark):
    ws = workspace(spark, "catalog_test")
    schema = create_schema(spark, f"{ws}/db")
    assert describe_schema(spark, schema)
    df = spark.createDataFrame(PHONES, PHONE_SCHEMA)
    save_managed(df, f"{schema}.managed")
    save_external(df, f"{schema}.external", f"{ws}/ext")
    managed_path = table_location(spark, f"{schema}.managed")
    spark.sql(f"DROP TABLE {schema}.managed")
    spark.sql(f"DROP TABLE {schema}.external")
    with pytest.raises(AnalysisException):
        spark.table(f"{schema}.managed")
    assert not path_exists(spark, managed_path)
    assert spark.read.parquet(f"{ws}/ext").count() == len(PHONES)


def test_view_scopes(spark):
    ws = workspace(spark, "views_test")
    schema = create_schema(spark, f"{ws}/db")
    save_managed(spark.createDataFrame(PHONES, PHONE_SCHEMA), f"{schema}.phones")
    views = create_views(spark, schema, f"{schema}.phones", "year > 2020")
    for name in (views.stored, views.session, views.application):
        assert sorted(r.id for r in spark.table(name).collect()) == [2, 3, 5]
    assert view_scopes(spark, views) == {"stored": True, "session": False, "application": True}


def test_sorting_an_unaggregated_stream_is_refused(spark):
    ws = workspace(spark, "sort_stream")
    spark.createDataFrame([], ORDER_SCHEMA).write.parquet(f"{ws}/landing")
    stream = file_stream(spark, f"{ws}/landing", "parquet", ORDER_SCHEMA).orderBy("order_id")
    with pytest.raises(AnalysisException):
        (stream.writeStream.foreachBatch(lambda df, i: None)
         .option("checkpointLocation", f"{ws}/ck").start())
