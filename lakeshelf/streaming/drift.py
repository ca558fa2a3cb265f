"""Ingest JSON-line files whose fields change over time, without losing a value.

The schema is inferred from the first files and stored.  Later files are read
under it; what it can't hold goes to a ``rescued`` column, field by field: fields
that the schema lacks, values of another type, and lines that aren't JSON at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.streaming.io import AVAILABLE_NOW, append_versions, stored_schema
from lakeshelf.tables.versioned import VersionedTable

#: Field name under which a line is rescued that is not a JSON object.
WHOLE_LINE = "_line"


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Lines (value, source_file) as the columns of ``schema``, ``rescued`` and ``source_file``.

    ``rescued`` lists each field with a value that the columns don't hold, by
    name, with its text: that of a string without quotes, anything else as JSON.
    It is NULL where every value fits.  A list or an object fits if it can be read
    at all; fields within it are not checked one by one.
    """
    raw = F.from_json("value", "map<string,string>")
    parsed = lines.select("source_file", "value", F.from_json("value", schema).alias("row"), raw.alias("raw"))

    def fits(name: Column) -> Column:
        held = F.lit(False)
        for field in schema.fieldNames():
            held |= (name == field) & F.col("row")[field].isNotNull()
        return held
    fields = F.filter(F.map_entries("raw"), lambda e: e.value.isNotNull() & ~fits(e.key))
    rescued = F.when(F.col("raw").isNull(), F.array(F.struct(F.lit(WHOLE_LINE).alias("field"), F.col("value").alias("value")))
                     ).otherwise(F.array_sort(F.transform(
                         fields, lambda e: F.struct(e.key.alias("field"), e.value.alias("value")))))
    return parsed.select(*[F.col("row")[f].alias(f) for f in schema.fieldNames()],
                         F.when(F.size(rescued) > 0, rescued).alias("rescued"), "source_file")


def ingest_drifting_files(spark: SparkSession, landing_dir: str, table: VersionedTable, checkpoint: str,
                          schema_location: str, trigger: str = AVAILABLE_NOW) -> None:
    """Append the rows of new JSON-line files to ``table``; each file is read once, restarts included."""
    schema = stored_schema(spark, landing_dir, "json", schema_location)
    lines = spark.readStream.text(landing_dir).select("value", F.col("_metadata.file_path").alias("source_file")).where(
        F.trim("value") != "")
    rows = parse_lines(lines, schema)
    if not table.exists():
        table.create(rows.schema)
    append_versions(rows, table, checkpoint, trigger)


def drift_report(rows: DataFrame) -> DataFrame:
    """Which files bring which fields that the stored schema can't hold, and how often."""
    return (rows.select("source_file", F.explode("rescued.field").alias("field"))
            .groupBy("source_file", "field").agg(F.count("*").alias("values")))
