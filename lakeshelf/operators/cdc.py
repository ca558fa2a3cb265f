"""Change-data-capture: fold a change feed into a keyed table.

The winning change of a key is the greatest of
``(sequence, is_delete, payload...)`` with NULL lowest, which is exactly
Spark's ordering of structs.  So the fold is one ``max`` aggregate: it is
associative and idempotent, gets map-side partial aggregation (a hot key is
reduced in every task before the shuffle), and gives the same answer for any
arrival order, file grouping or replay.  Deleted keys are kept as tombstones
with their sequence value so that a late, older change cannot revive them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIN = "_win"


def _is_delete(status: str, delete_value: str) -> Column:
    return F.coalesce(F.col(status) == F.lit(delete_value), F.lit(False))


def change_rank_struct(seq: str, status: str, payload: Sequence[str],
                       delete_value: str = "DELETE") -> Column:
    """Struct whose ordering is the change order: sequence, then delete, then payload."""
    return F.struct(F.col(seq).alias("seq"), _is_delete(status, delete_value).alias("is_delete"),
                    *[F.col(c) for c in payload])


def latest_change_state(changes: DataFrame, key: str, seq: str, status: str,
                        payload: Sequence[str], delete_value: str = "DELETE") -> DataFrame:
    """One row per key with its winning change, deletes kept as tombstones.

    Output columns: key, seq, is_delete, payload...  Rows with a NULL key or
    sequence are ignored.
    """
    valid = changes.filter(F.col(key).isNotNull() & F.col(seq).isNotNull())
    return (valid.groupBy(key)
            .agg(F.max(change_rank_struct(seq, status, payload, delete_value)).alias(WIN))
            .select(key, f"{WIN}.*"))


def winners(states: DataFrame, key: str) -> DataFrame:
    """One row per key from the winners of several batches: the greatest wins again."""
    cols = [c for c in states.columns if c != key]
    return (states.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias(WIN))
            .select(key, f"{WIN}.*"))


def current_rows(state: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """The live table: keys whose winning change is not a delete, control columns dropped."""
    return state.filter(~F.col("is_delete")).select(key, *payload)


def apply_changes(changes: DataFrame, key: str, seq: str, status: str,
                  payload: Sequence[str], delete_value: str = "DELETE") -> DataFrame:
    """APPLY CHANGES in batch: the current row per key after the whole feed."""
    return current_rows(latest_change_state(changes, key, seq, status, payload, delete_value),
                        key, payload)


def changes_by_time(changes: DataFrame, key: str, seq: str, status: str,
                    payload: Sequence[str], delete_value: str = "DELETE") -> DataFrame:
    """The winning change of each key and sequence value: key, seq, is_delete, payload...

    Rows with a NULL key or sequence are ignored.
    """
    return (changes.filter(F.col(key).isNotNull() & F.col(seq).isNotNull())
            .groupBy(key, seq).agg(F.max(F.struct(_is_delete(status, delete_value).alias("is_delete"),
                                                  *[F.col(c) for c in payload])).alias(WIN))
            .select(key, seq, f"{WIN}.*"))


def change_history(changes: DataFrame, key: str, seq: str, status: str,
                   payload: Sequence[str], delete_value: str = "DELETE",
                   bucket_seconds: int = 3600) -> DataFrame:
    """Type-2 history: one row per period during which a version of a key was current.

    Exact repeated changes count once; on equal sequence values only the
    winning change counts.  Each non-delete change opens a version valid from
    its sequence value to the next change of the key (NULL if none); a delete
    opens none but closes the previous version.

    ``seq`` must be a TIMESTAMP.  The next change is found without sorting a
    key's whole history in one task: changes are cut into (key, time bucket)
    groups, ``lead`` runs inside each group, and the last change of a group
    takes the first change of the key's next non-empty bucket from a small
    per-(key, bucket) summary.
    """
    per_time = (changes_by_time(changes, key, seq, status, payload, delete_value)
                .withColumn("_bucket", F.floor(F.unix_micros(seq) / F.lit(bucket_seconds * 10**6))))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(seq)
    linked = per_time.withColumn("_next", F.lead(seq).over(in_bucket))
    firsts = per_time.groupBy(key, "_bucket").agg(F.min(seq).alias("_first"))
    next_bucket = Window.partitionBy(key).orderBy("_bucket")
    bridges = firsts.select(key, "_bucket", F.lead("_first").over(next_bucket).alias("_bridge"))
    return (linked.join(bridges, [key, "_bucket"], "left")
            .withColumn("valid_to", F.coalesce("_next", "_bridge"))
            .filter(~F.col("is_delete"))
            .select(key, *payload, F.col(seq).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
