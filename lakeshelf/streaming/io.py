"""Structured Streaming sources and sinks for landing folders and tables.

Sources
  * ``stored_schema``: infer a file schema once, store it beside the
    checkpoint, and reuse it on every restart, so new columns in later files
    never change a running stream (the stored schema wins until reset).
  * ``file_stream``: each new file of a folder is read exactly once; the
    checkpoint's file log remembers what was read.
  * a versioned table can take a stream's place in ``each_batch``: its audit table
    is streamed, so rows arrive once they are published and never before.

Sinks
  * ``append_files``: Spark's file sink, exactly-once through its own
    metadata log; downstream streams and batch reads see committed files only.
  * ``each_batch``: a function of each micro-batch's rows, skipped for batches
    that its target table already holds.
  * ``append_versions``: one appended table version per micro-batch, skipped
    if the batch was already published (a replayed batch adds nothing).
  * ``replace_versions``: complete-mode results written as a full snapshot
    per micro-batch.

``run`` drives a query to the end of its input: ``available_now`` drains
the backlog and stops; a processing-time trigger keeps running until the
backlog is processed, then is stopped.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.sources.paths import is_folder, path_exists
from lakeshelf.tables.versioned import AUDIT_SCHEMA, VersionedTable

AVAILABLE_NOW = "available_now"


def stored_schema(spark: SparkSession, source_dir: str, fmt: str, schema_location: str,
                  options: dict | None = None) -> T.StructType:
    """The schema stored at ``schema_location``, inferred from ``source_dir`` on first use."""
    if path_exists(spark, f"{schema_location}/_SUCCESS"):
        return T.StructType.fromJson(json.loads(spark.read.text(schema_location).first().value))
    schema = spark.read.format(fmt).options(**(options or {})).load(source_dir).schema
    spark.sql("SELECT :schema", args={"schema": schema.json()}).write.text(schema_location)
    return schema


def file_stream(spark: SparkSession, source_dir: str, fmt: str, schema: T.StructType | str,
                options: dict | None = None) -> DataFrame:
    """New files of ``source_dir`` as a stream, under a fixed schema."""
    return spark.readStream.format(fmt).schema(schema).options(**(options or {})).load(source_dir)


def table_file_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table of a data folder, read as a stream (new rows only once).

    A table may be a folder of files, which is streamed itself, or a single
    file, which is picked from the data folder by name.
    """
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(table).schema
    if is_folder(spark, table):
        return spark.readStream.schema(schema).parquet(table)
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
            .parquet(tables_dir))


def sql_on_stream(spark: SparkSession, stream: DataFrame, view: str, query: str) -> DataFrame:
    """Run SQL over a stream through a temp view; the result is again a stream."""
    stream.createOrReplaceTempView(view)
    return spark.sql(query)


def _trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(query: StreamingQuery, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Wait until the query has processed all input available now, then stop it."""
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def each_batch(source: DataFrame | VersionedTable, target: VersionedTable,
               publish: Callable[[DataFrame, str, int], None], checkpoint: str,
               trigger: str = AVAILABLE_NOW, output_mode: str = "append") -> StreamingQuery:
    """Call ``publish(rows, query_id, batch_id)`` for each micro-batch that ``target`` lacks.

    ``source`` is a stream, or a versioned table whose appended rows are read
    as they are published; such a table must only be appended to.
    """
    stream, rows_of = source, lambda batch: batch
    if isinstance(source, VersionedTable):
        stream = source.spark.readStream.schema(AUDIT_SCHEMA).parquet(source.audit_dir)
        rows_of = source.appended

    def step(batch: DataFrame, batch_id: int) -> None:
        # Kept in the checkpoint: it survives restarts and changes with a new checkpoint at the
        # same path, so batches of a query that starts over are never taken for replays.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not target.has_batch(query_id, batch_id):
            publish(rows_of(batch), query_id, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(step).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def append_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: str = AVAILABLE_NOW, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a folder with Spark's exactly-once file sink, until drained.

    The sink numbers batches by folder and would take the first batches of a
    new checkpoint for replays and skip them, so a folder that already holds
    another checkpoint's batches is refused.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_spark_metadata") and not path_exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{path} was written with another checkpoint; start over in a new folder")
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if query_name:
        writer = writer.queryName(query_name)
    return run(_trigger(writer, trigger).start(), trigger)


def append_versions(df: DataFrame, table: VersionedTable, checkpoint: str,
                    trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append each micro-batch to a versioned table as one version, once per batch id."""
    def publish(rows: DataFrame, query_id: str, batch_id: int) -> None:
        table.append(rows, "STREAMING UPDATE", by_position=False, query_id=query_id, batch_id=batch_id)

    return each_batch(df, table, publish, checkpoint, trigger)


def replace_versions(df: DataFrame, table: VersionedTable, checkpoint: str,
                     trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Write a complete-mode aggregate as a full new table version each micro-batch."""
    def publish(rows: DataFrame, query_id: str, batch_id: int) -> None:
        table.overwrite(rows, "STREAMING UPDATE", query_id=query_id, batch_id=batch_id)

    return each_batch(df, table, publish, checkpoint, trigger, "complete")
