"""Catalog queries: categories, author ranks, parsing new exports, inserting new books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.csv_lines import parse_catalog_lines
from lakeshelf.operators.changes import merge_insert_only
from lakeshelf.operators.ranking import rank_desc
from lakeshelf.session import workspace
from lakeshelf.sources.paths import path_exists
from lakeshelf.sources.tables import BOOK_COLUMNS, BOOK_SCHEMA, book_catalog, catalog_update_lines
from lakeshelf.tables.catalog import (
    create_schema, create_views, describe_schema, save_external, save_managed, table_location,
    view_scopes)
from lakeshelf.tables.versioned import VersionedTable

CS_CATEGORY = "Computer Science"


def catalog_distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct category values, compared exactly."""
    return book_catalog(spark, tables_dir).select("category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM book_catalog"


def author_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("author").agg(F.count(F.lit(1)).alias("total_books"))


def author_counts_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors by number of catalog books, most first; ties share a rank."""
    ranked = rank_desc(author_counts(book_catalog(spark, tables_dir)), "total_books")
    return ranked.select("author", "total_books", "rank").orderBy("rank")


AUTHOR_COUNTS_RANKED_SQL = """
SELECT author, CAST(count(*) AS BIGINT) AS total_books,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM book_catalog GROUP BY author ORDER BY rank
"""


def parse_update_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed book rows, bad lines) of raw export lines."""
    good, bad = parse_catalog_lines(lines.select("file_name", "line_no", "line"))
    return good, bad


def catalog_update_lines_parse(spark: SparkSession, tables_dir: str,
                               quarantine: str | None = None) -> DataFrame:
    """Parse new catalog export lines; bad lines go to a quarantine table.

    Returns the good rows.  The quarantine table (file_name, line_no, line,
    reason) is written to ``quarantine``, by default a new folder of the job's
    workspace.
    """
    good, bad = parse_update_lines(catalog_update_lines(spark, tables_dir))
    bad.write.mode("errorifexists").parquet(quarantine or workspace(spark, "catalog_quarantine"))
    return good


def new_cs_books(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """Catalog plus parsed Computer Science rows whose (book_id, title) is not in the catalog."""
    return merge_insert_only(target.select(*BOOK_COLUMNS), parsed.select(*BOOK_COLUMNS),
                             ["book_id", "title"], F.col("category") == F.lit(CS_CATEGORY))


def merge_new_cs_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert new Computer Science books from the exports into a versioned catalog.

    An insert-only merge changes no existing row, so it is published as an
    append of the qualifying rows; a rerun with the same exports adds nothing.
    """
    good, _bad = parse_update_lines(catalog_update_lines(spark, tables_dir))
    table = VersionedTable(spark, workspace(spark, "catalog"))
    table.create(BOOK_SCHEMA)
    table.append(book_catalog(spark, tables_dir))
    table.insert_only(good.select(*BOOK_COLUMNS), ["book_id", "title"],
                      F.col("category") == F.lit(CS_CATEGORY))
    return table.read()


def catalog_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog as an external table inside a new schema, drop it, read its files.

    The rows returned come from the table's folder after the drop, which
    shows that an external table's files outlive it.
    """
    ws = workspace(spark, "catalog_schema")
    schema = create_schema(spark, f"{ws}/schema")
    describe_schema(spark, schema)
    catalog = book_catalog(spark, tables_dir)
    path = f"{ws}/external/books"
    table = f"{schema}.books_external"
    save_external(catalog, table, path)
    spark.table(table).count()
    spark.sql(f"DROP TABLE {table}")
    managed = f"{schema}.books_managed"
    save_managed(catalog, managed)
    managed_path = table_location(spark, managed)
    spark.sql(f"DROP TABLE {managed}")
    if path_exists(spark, managed_path) or not path_exists(spark, path):
        raise RuntimeError("a drop removed an external table's files or kept a managed table's")
    return spark.read.parquet(path)


def category_books_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computer Science books through a stored, a session and an application-wide view.

    Raises if a second session of the application does not see exactly the
    stored and the application-wide view.
    """
    ws = workspace(spark, "catalog_views")
    schema = create_schema(spark, f"{ws}/schema")
    save_managed(book_catalog(spark, tables_dir), f"{schema}.books")
    views = create_views(spark, schema, f"{schema}.books", f"category = '{CS_CATEGORY}'")
    scopes = view_scopes(spark, views)
    if scopes != {"stored": True, "session": False, "application": True}:
        raise RuntimeError(f"unexpected view visibility from a new session: {scopes}")
    return spark.table(views.stored)


CS_BOOKS_SQL = f"SELECT * FROM book_catalog WHERE category = '{CS_CATEGORY}'"
