"""Higher-order array expressions over order lines.

All of these are JVM-side lambdas (``transform``, ``filter``, ``aggregate``),
evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discounted_subtotals(books: Column | str, rate: str = "0.8") -> Column:
    """Each line's subtotal times an exact decimal rate, truncated toward zero to INT."""
    factor = F.lit(Decimal(rate))
    return F.transform(_col(books), lambda x: (x["subtotal"] * factor).cast("int"))


def lines_with_min_copies(books: Column | str, min_copies: int = 2) -> Column:
    """The lines whose quantity is at least ``min_copies``, in their original order."""
    return F.filter(_col(books), lambda x: x["quantity"] >= F.lit(min_copies))


def lines_subtotal(books: Column | str) -> Column:
    """Sum of line subtotals, NULL subtotals skipped; 0 for an empty or NULL array."""
    return F.coalesce(
        F.aggregate(_col(books), F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x["subtotal"], F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"))


def book_ids(books: Column | str) -> Column:
    """The book ids of the lines, in line order."""
    return F.transform(_col(books), lambda x: x["book_id"])


def distinct_flattened(arrays: Column | str) -> Column:
    """The distinct elements of an array of arrays, one level of nesting removed.

    ``flatten`` is NULL when an inner array is NULL; such inner arrays are
    dropped first so they add nothing.
    """
    return F.array_distinct(F.flatten(F.filter(_col(arrays), lambda a: a.isNotNull())))
