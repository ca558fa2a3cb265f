"""Parse raw ';'-separated catalog lines into typed book rows.

Rules: one trailing carriage return is removed; the header line and empty
lines are skipped; fields split on ';' outside double quotes and lose their
surrounding quotes; a line is good when all its quotes are closed, it has
exactly five fields and its price is empty or a decimal number.  Empty fields become NULL; nothing is
trimmed or re-cased.  Everything is a regular-expression column expression,
so parsing runs in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header of the catalog export files.
CATALOG_HEADER = "book_id;title;author;category;price"
CATALOG_FIELDS = ["book_id", "title", "author", "category", "price"]

_SPLIT_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*\z)'
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_one_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Fields of a ';' line, splitting outside double quotes, quotes removed."""
    parts = F.split(line, _SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda f: F.regexp_replace(f, r'^"(.*)"\z', "$1"))


def parse_catalog_lines(lines: DataFrame, line_col: str = "line",
                        header: str = CATALOG_HEADER) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (good typed rows, bad lines with a reason).

    Both outputs keep every other input column (such as file name and line
    number) so that each row can be traced to its line.
    """
    keep = [c for c in lines.columns if c != line_col]
    text = strip_one_cr(F.col(line_col))
    staged = (lines.withColumn("_text", text)
              .filter((F.col("_text") != F.lit(header)) & (F.col("_text") != F.lit("")))
              .withColumn("_fields", split_fields(F.col("_text"))))
    n_fields = F.size("_fields")
    price_txt = F.get(F.col("_fields"), 4)
    price_ok = (price_txt == "") | price_txt.rlike(_DECIMAL)
    quotes = F.regexp_count("_text", F.lit('"'))
    reason = (F.when(quotes % 2 == 1, F.lit("a quote is never closed"))
              .when(n_fields != 5, F.concat(F.lit("expected 5 fields, got "), n_fields.cast("string")))
              .when(~price_ok, F.lit("price is not a decimal number")))
    staged = staged.withColumn("_reason", reason)

    def field(i: int) -> Column:
        v = F.get(F.col("_fields"), i)
        return F.when(v != "", v)

    good = staged.filter(F.col("_reason").isNull()).select(
        *keep,
        *[field(i).alias(name) for i, name in enumerate(CATALOG_FIELDS[:4])],
        field(4).cast("double").alias("price"),
    )
    bad = staged.filter(F.col("_reason").isNotNull()).select(
        *keep, F.col(line_col), F.col("_reason").alias("reason"))
    return good, bad
