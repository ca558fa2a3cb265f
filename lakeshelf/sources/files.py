"""Scans of raw files in place, and appends of files to a folder.

These are thin on purpose: each is one Spark reader or writer call with the
options that give the documented behaviour.  Listing a folder is a
``binaryFile`` scan without its ``content`` column, so the file bytes are
never read and the listing itself runs as a distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines from one file, a glob or a folder; the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV without options: ',' separates, no header, every column a string (_c0, _c1, ...)."""
    return spark.read.csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ";", header: bool = True) -> DataFrame:
    """CSV under a declared schema; empty fields read as NULL."""
    return spark.read.csv(path, schema=schema, sep=sep, header=header)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``, without the line break."""
    return spark.read.text(path)


def scan_binary(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file: path, modificationTime, length and content (all bytes)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def file_inventory(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under a folder, searched recursively, without reading file bytes.

    Selecting only path, length and modification time lets the binaryFile
    source skip reading content altogether.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        "path", "length", F.col("modificationTime").alias("modification_time"))


def with_source_file(df: DataFrame, column: str = "file_path") -> DataFrame:
    """Tag each row with the full path of the file it was read from.

    Uses the file-source ``_metadata`` column, resolved at the scan, so the
    tag stays correct after joins and shuffles (unlike input_file_name()).
    """
    return df.withColumn(column, F.col("_metadata.file_path"))


def write_csv(df: DataFrame, folder: str, sep: str = ";", header: bool = True,
              mode: str = "errorifexists") -> None:
    """Write rows as CSV files; NULL becomes an empty field and blanks are kept as written."""
    df.write.mode(mode).csv(folder, sep=sep, header=header,
                            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def append_csv(df: DataFrame, folder: str, sep: str = ";", header: bool = True) -> None:
    """Append rows as further CSV files in a folder that a file-backed table reads."""
    write_csv(df, folder, sep, header, mode="append")
