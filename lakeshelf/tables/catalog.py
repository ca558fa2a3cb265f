"""Catalog tables and views: schemas, managed and external tables, file-backed
tables, tables created from queries, and the three view scopes.

Names are made unique per call so that jobs sharing one session never
collide; every schema gets an explicit location inside the job's workspace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshelf.session import unique_name


def create_schema(spark: SparkSession, location: str, prefix: str = "shop") -> str:
    """CREATE SCHEMA with a root folder; returns its name."""
    name = unique_name(prefix)
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{location}'")
    return name


def describe_schema(spark: SparkSession, name: str) -> dict[str, str]:
    """DESCRIBE SCHEMA EXTENDED as a dict (name, location, ...)."""
    rows = spark.sql(f"DESCRIBE SCHEMA EXTENDED {name}").collect()
    return {r[0]: r[1] for r in rows}


def table_location(spark: SparkSession, table: str) -> str:
    """The folder holding a catalog table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r[1] for r in rows if r[0] == "Location")


def save_managed(df: DataFrame, table: str) -> None:
    """A managed table: the catalog owns its files, which a drop removes."""
    df.write.mode("errorifexists").saveAsTable(table)


def save_external(df: DataFrame, table: str, path: str) -> None:
    """An external table at a user path; a drop keeps its files."""
    df.write.mode("errorifexists").option("path", path).saveAsTable(table)


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_csv_table(spark: SparkSession, table: str, folder: str, schema: T.StructType,
                     sep: str = ";", header: bool = True) -> None:
    """A file-backed table over a CSV folder under a declared schema."""
    spark.sql(f"""
        CREATE TABLE {table} ({ddl(schema)})
        USING CSV
        OPTIONS (header '{str(header).lower()}', delimiter '{sep}')
        LOCATION '{folder}'
    """)


def create_table_as(spark: SparkSession, table: str, query: str) -> None:
    """CREATE TABLE ... AS SELECT: store a query result under the query's schema."""
    spark.sql(f"CREATE TABLE {table} AS {query}")


def refresh(spark: SparkSession, table: str) -> None:
    """Drop cached file listings so reads see files appended since."""
    spark.catalog.refreshTable(table)


@dataclass(frozen=True)
class ViewNames:
    stored: str
    session: str
    application: str


def create_views(spark: SparkSession, schema: str, source_table: str, where: str) -> ViewNames:
    """The same filtered query as a stored view, a session view and an application-wide view.

    A stored view can only refer to stored objects, so it reads the stored
    table; the application-wide view lives in Spark's ``global_temp`` schema.
    """
    stored = f"{schema}.{unique_name('view')}"
    session = unique_name("temp_view")
    application = unique_name("global_view")
    query = f"SELECT * FROM {source_table} WHERE {where}"
    spark.sql(f"CREATE OR REPLACE VIEW {stored} AS {query}")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {session} AS {query}")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW {application} AS {query}")
    return ViewNames(stored, session, f"global_temp.{application}")


def view_scopes(spark: SparkSession, views: ViewNames) -> dict[str, bool]:
    """Which views a new session of the same application can see."""
    other = spark.newSession()
    return {
        "stored": other.catalog.tableExists(views.stored),
        "session": other.catalog.tableExists(views.session),
        "application": other.catalog.tableExists(views.application),
    }
