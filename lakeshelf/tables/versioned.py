"""Tables with a history, made of ordinary Parquet folders.

Layout of a table folder::

    <path>/data/<version>-<attempt>/part-*.parquet   rows of one write
    <path>/audit/part-*.parquet                      one row per version

Each write is a plain Spark write into a folder of its own, followed by one row
in the ``audit`` table.  An append keeps the previous row's ``base_version``; any
other write starts a new one.  So version N is made of the folders that the
audit rows from its base to N name, and reading an old version, the history and
what may be expired are queries over the audit table.  A write that dies before
its audit row leaves a folder that no row names, and its rows are never read.

One writer at a time.  Updates, deletes, merges and restores write the whole
table again.  Every version adds a small audit file, so streams into a table
should use triggers of minutes rather than seconds.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.functions.zorder import z_value
from lakeshelf.operators.changes import delete_where, merge_update_insert, rows_to_insert, update_where
from lakeshelf.sources.paths import append_row, hadoop_path, path_exists

AUDIT_SCHEMA = ("version BIGINT, base_version BIGINT, operation STRING, written_at TIMESTAMP, rows_written BIGINT, "
                "num_rows BIGINT, folder STRING, table_schema STRING, comment STRING, query_id STRING, "
                "batch_id BIGINT, metrics STRING")
DEFAULT_RETENTION_HOURS = 168.0
# Ids that hardly repeat within a file, as in large tables, take far less space than with Parquet's usual snappy.
COMPRESSION = "zstd"


class VersionNotFound(LookupError):
    """The requested version was never written or its files were expired."""


class SchemaMismatch(ValueError):
    """A write does not fit the table's schema."""


class VersionedTable:
    """A table folder with numbered versions.

    With a ``name``, a stored view of that name reads the newest version from any
    session that shares the catalog; each write points it to the new version.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.data_dir = f"{self.path}/data"
        self.audit_dir = f"{self.path}/audit"
        self._written: set[str] = set()

    # ---- history -----------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.audit_dir)

    def history(self) -> DataFrame:
        """One row per version: version, operation, written_at, rows_written, and more."""
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_dir)

    def _audit(self, version: int | None = None) -> Row:
        """The audit row of a version (default: the latest)."""
        if not self.exists():
            raise VersionNotFound(f"no table at {self.path}")
        rows = self.history() if version is None else self.history().where(F.col("version") == version)
        found = rows.orderBy(F.desc("version")).first()
        if found is None:
            raise VersionNotFound(f"version {version} of {self.path} does not exist")
        return found

    def latest_version(self) -> int:
        return self._audit().version

    def schema(self, version: int | None = None) -> T.StructType:
        return _schema(self._audit(version))

    def comment(self) -> str | None:
        """The table comment recorded with the latest version."""
        return self._audit().comment

    def num_rows(self) -> int:
        return self._audit().num_rows

    def rewritten_rows(self) -> int:
        """Rows that the last rewrite wrote; later versions only appended."""
        return self._audit(self._audit().base_version).rows_written

    def has_batch(self, query_id: str, batch_id: int) -> bool:
        """Whether a streaming batch was already published (Spark may deliver the last one twice)."""
        same = (F.col("query_id") == query_id) & (F.col("batch_id") >= batch_id)
        return self.exists() and not self.history().where(same).isEmpty()

    # ---- reads -------------------------------------------------------------
    def _folders(self, audit: Row) -> list[str]:
        """The folders that hold the rows of a version."""
        if audit.base_version == audit.version:
            return [f"{self.data_dir}/{audit.folder}"]
        parts = self.history().where(F.col("version").between(audit.base_version, audit.version))
        return [f"{self.data_dir}/{r.folder}" for r in parts.select("folder").collect()]

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest)."""
        audit = self._audit(version)
        try:
            return self.spark.read.schema(_schema(audit)).parquet(*self._folders(audit))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            raise VersionNotFound(f"version {audit.version} of {self.path} was expired") from err

    def create_view(self, name: str) -> None:
        """Let SQL of this session read the current version as ``name``."""
        self.read().createOrReplaceTempView(name)

    def publish_name(self) -> None:
        """Point the stored view ``name`` to the latest version."""
        audit = self._audit()
        folders = ",".join(f.rsplit("/", 1)[1] for f in self._folders(audit))
        columns = ", ".join(f"`{c}`" for c in _schema(audit).fieldNames())
        comment = (audit.comment or "").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} COMMENT '{comment}' AS "
                       f"SELECT {columns} FROM parquet.`{self.data_dir}/{{{folders}}}`")

    def appended(self, audits: DataFrame) -> DataFrame:
        """The rows that the given audit rows added, for streams over the audit table.

        Raises if one of them rewrote the table: its rows are not new ones.
        """
        found = audits.select("version", "base_version", "operation", "folder").collect()
        for r in found:
            if r.version and r.base_version == r.version:
                raise ValueError(f"version {r.version} of {self.path} ({r.operation}) rewrote the table; "
                                 "it cannot be read as a stream of appended rows")
        return self.spark.read.schema(self.schema()).parquet(*[f"{self.data_dir}/{r.folder}" for r in found])

    def _files(self, folders: Sequence[str]) -> DataFrame:
        return (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                .load(list(folders)).select("path", "length", "modificationTime"))

    def detail(self) -> DataFrame:
        """Data files, their total size and the row count of the current version."""
        audit = self._audit()
        return self._files(self._folders(audit)).agg(
            F.count("*").alias("num_files"), F.coalesce(F.sum("length"), F.lit(0)).alias("size_in_bytes"),
            F.lit(audit.num_rows).cast("bigint").alias("num_rows"))

    # ---- writes ------------------------------------------------------------
    def _publish(self, operation: str, data: DataFrame, last: Row | None, append: bool = False,
                 comment: str | None = None, query_id: str | None = None, batch_id: int | None = None,
                 metrics: Callable[[], dict] | None = None) -> int:
        """Write ``data`` to a new folder and add the audit row that makes it a version."""
        version = last.version + 1 if last else 0
        folder, counted = f"{version:012d}-{uuid.uuid4().hex}", Observation()
        self._written.add(folder)
        data.observe(counted, F.count("*").alias("rows")).write.parquet(
            f"{self.data_dir}/{folder}", compression=COMPRESSION)
        rows = int(counted.get.get("rows") or 0)
        now = dt.datetime.now(dt.timezone.utc)
        if last:
            now = max(now, last.written_at.astimezone(dt.timezone.utc) + dt.timedelta(milliseconds=1))
        append_row(self.spark, self.audit_dir, AUDIT_SCHEMA, {
            "version": version, "base_version": last.base_version if append else version, "operation": operation,
            "written_at": now, "rows_written": rows, "num_rows": rows + (last.num_rows if append else 0),
            "folder": folder, "table_schema": last.table_schema if append else data.schema.json(),
            "comment": comment if comment is not None or not last else last.comment, "query_id": query_id,
            "batch_id": batch_id, "metrics": json.dumps(metrics()) if metrics else None})
        if self.name:
            self.publish_name()
        return version

    def create(self, schema: T.StructType | DataFrame, comment: str | None = None, operation: str = "CREATE",
               query_id: str | None = None, batch_id: int | None = None) -> int:
        """Version 0: an empty table with ``schema``, or a table holding ``schema``'s rows."""
        if self.exists():
            raise FileExistsError(f"table already exists at {self.path}")
        data = schema if isinstance(schema, DataFrame) else self.spark.createDataFrame([], schema)
        return self._publish(operation, data, None, comment=comment, query_id=query_id, batch_id=batch_id)

    def append(self, df: DataFrame, operation: str = "WRITE", by_position: bool = True,
               query_id: str | None = None, batch_id: int | None = None,
               metrics: Callable[[], dict] | None = None) -> int:
        """INSERT INTO: add rows; earlier rows stay where they are.

        ``metrics`` is called after the rows are written (observed counters
        are filled by then) and its result is stored in the same audit row, so
        the rows and their metrics are published together or not at all.
        """
        last = self._audit()
        schema = _schema(last)
        data = _conform(df, schema) if by_position else df.select(*schema.fieldNames())
        return self._publish(operation, data, last, True, query_id=query_id, batch_id=batch_id, metrics=metrics)

    def insert_values(self, rows: Sequence[tuple]) -> int:
        """INSERT INTO ... VALUES: add literal rows, given by position."""
        return self.append(self.spark.createDataFrame(list(rows), self.schema()))

    def overwrite(self, df: DataFrame, operation: str = "WRITE", keep_schema: bool = True,
                  comment: str | None = None, query_id: str | None = None, batch_id: int | None = None) -> int:
        """Replace all rows.  ``keep_schema`` is INSERT OVERWRITE; otherwise CREATE OR REPLACE."""
        last = self._audit() if self.exists() else None
        data = _conform(df, _schema(last)) if keep_schema and last else df
        return self._publish(operation, data, last, comment=comment, query_id=query_id, batch_id=batch_id)

    def update(self, predicate: Column, assignments: Mapping[str, Column]) -> int:
        """UPDATE ... WHERE, saved as a new version."""
        return self.overwrite(update_where(self.read(), predicate, assignments), "UPDATE")

    def delete(self, predicate: Column) -> int:
        """DELETE ... WHERE, saved as a new version."""
        return self.overwrite(delete_where(self.read(), predicate), "DELETE")

    def merge_upsert(self, source: DataFrame, key: str, matched_condition: Column,
                     update_columns: Sequence[str]) -> int:
        """MERGE with update-when-matched and insert-when-not-matched, as one new version.

        Raises MergeConflictError, publishing nothing, on an ambiguous match.
        """
        return self.overwrite(
            merge_update_insert(self.read(), source, key, matched_condition, update_columns), "MERGE")

    def insert_only(self, source: DataFrame, keys: Sequence[str], condition: Column | None = None) -> int:
        """MERGE with insert-when-not-matched only: an append of the qualifying source rows."""
        return self.append(rows_to_insert(self.read(), source, keys, condition), "MERGE")

    def restore(self, version: int) -> int:
        """Make ``version`` current again, its schema included, as a new version."""
        return self.overwrite(self.read(version), "RESTORE", keep_schema=False)

    def compact(self, target_file_bytes: int = 128 * 1024 * 1024,
                cluster_by: Sequence[str] = (), tie_breakers: Sequence[str] = (),
                zorder_by: Sequence[str] = ()) -> int:
        """OPTIMIZE [ZORDER BY]: rewrite the current rows into about size/target files.

        With ``cluster_by``, rows are range-partitioned on those columns (plus
        ``tie_breakers``, which let Spark split one very frequent key value
        across files) and sorted within each file, so each file covers a
        narrow key range and Parquet min/max statistics skip the others.
        With ``zorder_by`` (numeric, date or timestamp columns), rows are
        ordered by their Z-value, so files are narrow in every listed column.
        """
        n_files = max(1, math.ceil(self.detail().first().size_in_bytes / target_file_bytes))
        df = self.read()
        if zorder_by:
            keys = ["_z", *tie_breakers]
            data = (df.withColumn("_z", z_value(df, zorder_by))
                    .repartitionByRange(n_files, *keys).sortWithinPartitions(*keys).drop("_z"))
        elif cluster_by:
            keys = list(cluster_by) + list(tie_breakers)
            data = df.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys)
        else:
            data = df.coalesce(n_files)
        return self.overwrite(data, "OPTIMIZE")

    def cluster_on_two(self, first: str, second: str, n_files: int) -> int:
        """Rewrite the table so that a value of either column lies in about sqrt(n_files) files.

        Rows are cut into stripes by ``first``, and each stripe into files by
        ``second``.  Columns of any sortable type will do.  Ties in ``first`` are
        broken by ``second``, so a very frequent value fills several stripes.
        """
        stripes = math.isqrt(n_files)
        striped = self.read().repartitionByRange(stripes, first, second).withColumn("_stripe", F.spark_partition_id())
        data = striped.repartitionByRange(n_files, "_stripe", second, first).sortWithinPartitions(first, second)
        return self.overwrite(data.drop("_stripe"), "OPTIMIZE")

    def file_ranges(self, columns: Sequence[str]) -> DataFrame:
        """Smallest and largest value of each column in every data file: path, min_<column>, max_<column>."""
        return self.read().groupBy(F.col("_metadata.file_path").alias("path")).agg(*[
            f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))])

    # ---- expiry ------------------------------------------------------------
    def unneeded_files(self, cutoff: dt.datetime) -> DataFrame:
        """Data files that no version current since ``cutoff`` reads: path, folder.

        A version was current until its successor was written.  Files of dead
        writes are listed once they are older than ``cutoff``; a younger one may
        belong to a write that is still going on.
        """
        replaced_at = F.lead("written_at").over(Window.orderBy("version"))
        retained = self.history().withColumn("replaced_at", replaced_at).where(
            F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.lit(cutoff)))
        oldest = retained.agg(F.min("base_version")).first()[0]
        files = self._files([f"{self.data_dir}/*"]).withColumn("folder", F.element_at(F.split("path", "/"), -2))
        known = self.history().select("folder", (F.col("version") >= oldest).alias("needed"))
        return (files.join(known, "folder", "left")
                .where(~F.coalesce("needed", F.col("modificationTime") >= F.lit(cutoff))).select("path", "folder"))

    def expire(self, retain_hours: float = DEFAULT_RETENTION_HOURS,
               allow_short_retention: bool = False) -> DataFrame:
        """VACUUM: find data files that no retained version needs and remove those written here.

        Retained versions are the current one and those that were current
        within ``retain_hours``: a version's time runs from its replacement.
        A retention below the default needs ``allow_short_retention``, because
        it makes older versions unreadable.

        Returns ``path`` and ``removed`` for each unneeded file.  Only files
        that this object wrote are removed.  For files of other runs the list
        tells what can go; removing them is left to whoever owns the storage.
        """
        if retain_hours < DEFAULT_RETENTION_HOURS and not allow_short_retention:
            raise ValueError(
                f"retention of {retain_hours} hours is below the safe default of "
                f"{DEFAULT_RETENTION_HOURS}; pass allow_short_retention=True to expire anyway")
        self.latest_version()
        now = dt.datetime.now(dt.timezone.utc)
        listing = f"{self.path}/expired/{now:%Y%m%dT%H%M%S%f}"
        (self.unneeded_files(now - dt.timedelta(hours=retain_hours))
         .select("path", "folder", F.col("folder").isin(*self._written).alias("removed")).write.parquet(listing))
        listed = self.spark.read.parquet(listing)
        for row in listed.where("removed").select("folder").distinct().collect():
            p, fs = hadoop_path(self.spark, f"{self.data_dir}/{row.folder}")
            fs.delete(p, True)
        return listed.select("path", "removed")


def _schema(audit: Row) -> T.StructType:
    return T.StructType.fromJson(json.loads(audit.table_schema))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(f"write has {len(df.columns)} columns, table has {len(schema.fields)}: "
                             f"{df.columns} vs {schema.fieldNames()}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
