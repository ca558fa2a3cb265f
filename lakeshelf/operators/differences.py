"""Differences between two states of a keyed table, and their application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def keyed_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """What turns ``old`` into ``new``: the key, ``change``, and ``old_`` and ``new_`` values of ``columns``.

    Keys are unique in both tables and not NULL.  Values are compared exactly,
    with NULL equal to NULL; a row that is the same in both gives none.
    """
    before = old.select(key, F.struct(*columns).alias("_old"))
    after = new.select(key, F.struct(*columns).alias("_new"))
    change = (F.when(F.col("_old").isNull(), INSERT).when(F.col("_new").isNull(), DELETE).otherwise(UPDATE))
    return (before.join(after, key, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(key, change.alias("change"), *[F.col(f"_{side}.{c}").alias(f"{side}_{c}")
                                                   for side in ("old", "new") for c in columns]))


def apply_keyed_changes(old: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``old`` brought up to date with the rows of ``keyed_changes``."""
    kept = old.select(key, *columns).join(changes.select(key), key, "left_anti")
    written = changes.where(F.col("change") != DELETE).select(key, *[F.col(f"new_{c}").alias(c) for c in columns])
    return kept.unionByName(written)
