"""Row-level changes as DataFrame-to-DataFrame functions.

Plain Parquet has no UPDATE, DELETE or MERGE, so each change is expressed as
a plan whose result is saved as the table's next version.  The functions know
nothing about storage; any table format can store their results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import ensure_checkpoint_dir


class MergeConflictError(RuntimeError):
    """Two different source rows would update the same target row."""


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET c = e WHERE p, as one projection.

    Right-hand sides see the old row; a NULL predicate leaves the row alone;
    new values are cast to the column's type.
    """
    hit = F.coalesce(predicate, F.lit(False))
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(hit, assignments[name].cast(types[name]))
                        .otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """DELETE ... WHERE p: keep rows whose predicate is false or NULL."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def rows_to_insert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   condition: Column | None = None) -> DataFrame:
    """The source rows an insert-only MERGE adds: passing the condition, no equal keys in the target.

    Every copy of a qualifying row is kept.  NULL keys count as equal, so a
    rerun with the same source inserts nothing more.  The key-only projection of the target keeps
    the anti join's shuffle narrow.
    """
    src = source if condition is None else source.filter(F.coalesce(condition, F.lit(False)))
    known = target.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in keys]
    return src.join(known, same, "left_anti").select(*target.columns)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str],
                      condition: Column | None = None) -> DataFrame:
    """MERGE ... WHEN NOT MATCHED [AND condition] THEN INSERT *: the whole resulting table.

    Target rows never change; see ``rows_to_insert`` for what is added.
    """
    return target.unionByName(rows_to_insert(target, source, keys, condition))


def plan_upsert(target: DataFrame, source: DataFrame, key: str, matched_condition: Column,
                update_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(updates, inserts) of an upsert MERGE, after checking that no target row is updated twice.

    ``updates`` has the key and ``_new_<col>`` for each updated column, one
    row per updated target row; ``inserts`` are the source rows matching no
    target row.  Source rows equal in all columns count once.
    ``matched_condition`` may refer to ``t.<col>`` and ``s.<col>``.  Raises
    MergeConflictError if two different source rows would update one target
    row.
    """
    src = source.dropDuplicates()
    t = target.alias("t")
    s = src.alias("s")
    pairs = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "inner").filter(
        F.coalesce(matched_condition, F.lit(False)))
    ensure_checkpoint_dir(source.sparkSession)
    # The matched rows are computed once and saved: the conflict check and the
    # merge both read them, and the join behind them is the costly part.
    updates = pairs.select(F.col(f"t.{key}").alias(key),
                           *[F.col(f"s.{c}").alias(f"_new_{c}") for c in update_columns]
                           ).checkpoint()
    conflicts = updates.groupBy(key).count().filter(F.col("count") > 1)
    if conflicts.limit(1).count() > 0:
        example = conflicts.first()
        raise MergeConflictError(
            f"merge failed: several source rows update the target row with {key}={example[key]!r}")
    inserts = src.join(target.select(key), key, "left_anti").select(*target.columns)
    return updates, inserts


def merge_update_insert(target: DataFrame, source: DataFrame, key: str,
                        matched_condition: Column, update_columns: Sequence[str]) -> DataFrame:
    """MERGE ... WHEN MATCHED AND cond THEN UPDATE SET cols WHEN NOT MATCHED THEN INSERT *.

    ``target`` must have unique, non-NULL keys.  A matched target row passing
    the condition takes ``update_columns`` from its source row; other target
    rows stay once, unchanged.  Source rows matching no target row are
    inserted whole, NULL and repeated keys included.  If two different
    source rows would update one target row, MergeConflictError is raised
    before any result exists.  Returns the whole resulting table.
    """
    updates, inserts = plan_upsert(target, source, key, matched_condition, update_columns)
    return _apply_updates(target, updates, key, update_columns).unionByName(inserts)


def _apply_updates(target: DataFrame, updates: DataFrame, key: str,
                   update_columns: Sequence[str]) -> DataFrame:
    flagged = updates.withColumn("_matched", F.lit(True))
    joined = target.join(flagged, key, "left")
    cols = []
    for c in target.columns:
        if c in update_columns:
            cols.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
