"""As-of join: give each row the last event of its key that happened by its time.

Rows and events are united and cut into (key, time bucket) groups.  Within a
group a window carries the last event forward, so no row is compared with more
than its neighbours.  The event that was last when a bucket began comes from a
summary with one row per group and is added to it as its first event.  A key
with very many rows is thus spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CARRIED, _EVENT, _ROW = 0, 1, 2


def as_of_join(rows: DataFrame, events: DataFrame, key: str, time: str, found: str,
               bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` with a struct column ``found``: the last of ``events`` with an equal key and no later time.

    Both tables have the columns ``key`` and ``time`` (a timestamp); the struct
    holds the event's time and its other columns.  It is NULL for a row that no
    event precedes, and for a NULL key or time.  An event at the very time of a
    row counts.  Every row is returned once.  Events must be unique by key and
    time.
    """
    def bucket(at: str) -> Column:
        return F.floor(F.unix_micros(at) / F.lit(bucket_seconds * 10**6))

    event = F.struct(*[F.col(c) for c in events.columns if c != key])
    happened = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), bucket(time).alias("_bucket"), F.col(time).alias("_time"),
        F.lit(_EVENT).alias("_kind"), event.alias("_found"))
    asked = rows.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), bucket(time).alias("_bucket"),
                        F.col(time).alias("_time"), F.lit(_ROW).alias("_kind"))

    # The last event of each group, and every group with rows, in the order of their buckets.
    last = happened.groupBy("_key", "_bucket").agg(F.max_by("_found", "_time").alias("_found"))
    groups = last.unionByName(asked.where("_key IS NOT NULL AND _bucket IS NOT NULL").select("_key", "_bucket").distinct(),
                              allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = (groups.select("_key", "_bucket", F.last("_found", ignorenulls=True).over(earlier).alias("_found"))
               .where("_found IS NOT NULL").dropDuplicates(["_key", "_bucket"])
               .select("_key", "_bucket", F.lit(_CARRIED).alias("_kind"), "_found"))

    so_far = (Window.partitionBy("_key", "_bucket").orderBy(F.col("_kind") != _CARRIED, "_time", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    united = asked.unionByName(happened, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    matched = united.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).where(F.col("_kind") == _ROW)
    # Rows without a time sort before all events but after a carried one, which must not count for them.
    return matched.select("_row.*", F.when(F.col("_time").isNotNull(), F.col("_found")).alias(found))
