"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import workspace

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can reach: nothing
    upstream is computed twice, and a lost executor costs its own tasks only.
    The shuffle files behind the table are of no more use, so Spark deletes
    them right after the write instead of at some later garbage collection.
    """
    spark, path = df.sparkSession, workspace(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand at most 8 MB at a time to Python.

    Workers keep several arrays for each batch, and a batch of long texts can
    otherwise reach 64 MB.  A smaller limit of the session stays as it is.
    """
    if int(spark.conf.get(BATCH_BYTES).rstrip("b")) > 8 << 20:
        spark.conf.set(BATCH_BYTES, str(8 << 20))


def row_key(id_col: str, text_col: str) -> Column:
    """A join key for a document row.

    Ids may be NULL or repeated: the struct is never NULL and compares NULL
    fields as equal, and rows that share an id but not a text stay apart.
    Rows equal in both are interchangeable.  Texts are told apart by 128 bits,
    two hashes with different seeds, as any number of ids may be NULL.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                    F.xxhash64(F.lit(1), F.col(text_col)).alias("second_hash"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character keeps its form."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pick_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``chosen`` (key, twins), each once.

    ``twins`` counts the rows that share the key.  They agree in id and text,
    so any one of them stands for all.  ``chosen`` is about as long as ``docs``,
    so the tables are merged at every size and neither is broadcast.
    """
    found = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")).join(
        chosen.select("key", "twins").hint("merge"), "key")
    plain = found.where("twins = 1").select("row.*")
    if chosen.where("twins > 1").isEmpty():
        return plain
    return plain.unionByName(found.where("twins > 1").dropDuplicates(["key"]).select("row.*"))
