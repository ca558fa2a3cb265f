"""Competition ranks ("1 + number of rows with a greater value") without a global sort window.

A window without PARTITION BY moves every row into one task.  Instead:

* ``rank_desc``: histogram of values, ranks computed over the histogram (one
  row per distinct value), then joined back.  When the value is a count of
  rows, the number of distinct values is at most sqrt(2 * rows), so the
  histogram stays small however large the input grows.
* ``top_k_per_group``: ranks first within (group, salt bucket) and keeps the
  local top k, then ranks the survivors per group.  A row in the group's top
  k is in its bucket's top k, so the result is exact, and a hot group is
  spread over many tasks before the final, small window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` is greater (NULLs last)."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        F.col(value).alias("_v"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias(rank_col))
    return (df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "inner").drop("_v"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], value: str, k: int,
                    salt_from: Sequence[str], rank_col: str = "rank",
                    buckets: int = 64) -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) within ``groups`` is <= k; ties kept."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(buckets)))
    local = Window.partitionBy(*groups, "_salt").orderBy(F.desc_nulls_last(value))
    candidates = (salted.withColumn("_local_rank", F.rank().over(local))
                  .filter(F.col("_local_rank") <= k).drop("_local_rank", "_salt"))
    final = Window.partitionBy(*groups).orderBy(F.desc_nulls_last(value))
    return (candidates.withColumn(rank_col, F.rank().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))
