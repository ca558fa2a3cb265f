"""Questions about paths on whatever file system the cluster uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def append_row(spark: SparkSession, folder: str, schema: str, row: dict) -> None:
    """Append one row to a Parquet folder; readers see it whole or not at all."""
    fields = ", ".join(f"CAST(:{name} AS {kind}) AS {name}" for name, kind in (
        column.split(" ", 1) for column in schema.split(", ")))
    spark.sql(f"SELECT {fields}", args=row).write.mode("append").parquet(folder)
