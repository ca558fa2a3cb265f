"""Z-order values: interleave the bits of per-column bucket numbers.

Rows sorted by the Z-value keep nearby values of *every* listed column close
together, so after clustering each file covers a small box in all the
columns and Parquet min/max statistics can skip files for filters on any of
them.  Bucket boundaries come from one approximate-quantile aggregate (a
single small row); each row's bucket is the number of boundaries below its
value, and the bucket bits are interleaved with shifts and bitwise ORs, all
as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(value: Column, bounds: list) -> Column:
    """Number of boundaries strictly below ``value`` (NULL values go to bucket 0)."""
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.coalesce(F.size(F.filter(arr, lambda x: x < value)), F.lit(0)).cast("long")


def z_value(df: DataFrame, columns: Sequence[str], bits: int = 8,
            accuracy: int = 10000) -> Column:
    """A BIGINT whose order interleaves ``columns`` (numeric, date or timestamp), ``bits`` each."""
    if len(columns) * bits > 62:
        raise ValueError("too many bits for one BIGINT Z-value")
    buckets = 1 << bits
    quantiles = [i / buckets for i in range(1, buckets)]
    row = df.agg(*[F.percentile_approx(F.col(c), quantiles, accuracy).alias(c)
                   for c in columns]).first()
    bucket_cols = [_bucket(F.col(c), sorted(set(b for b in (row[c] or []) if b is not None)))
                   for c in columns]
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for k, b in enumerate(bucket_cols):
            one = F.shiftright(b, bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(one, bit * len(columns) + k))
    return z
