"""Stored SQL functions over email addresses.

Both functions are SQL scalar functions kept in the session catalog, so SQL
users call them by name and Catalyst inlines their bodies into the plan (no
Python runs per row).  The same logic is offered as ``Column`` helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Labels for the domain suffixes, and the fallback prefix, as the function
# returns them (the fallback keeps its original spelling).
SITE_TYPE_LABELS = {
    ".com": "Commercial business",
    ".org": "Non-profits organization",
    ".edu": "Educational institution",
}
UNKNOWN_SITE_PREFIX = "Unknow extenstion for domain: "


def _domain(email: Column) -> Column:
    # Text after the first '@' up to the next '@' or the end; NULL without '@'.
    return F.get(F.split(email, "@"), 1)


def email_url(email: Column | str) -> Column:
    """'https://www.' followed by the email's domain; NULL without '@'."""
    e = F.col(email) if isinstance(email, str) else email
    return F.concat(F.lit("https://www."), _domain(e))


def site_type(email: Column | str) -> Column:
    """Label an email by its suffix: .com, .org, .edu, else a message naming the domain."""
    e = F.col(email) if isinstance(email, str) else email
    out = None
    for suffix, label in SITE_TYPE_LABELS.items():
        cond = e.endswith(suffix)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.concat(F.lit(UNKNOWN_SITE_PREFIX), _domain(e)))


def create_email_url_function(spark: SparkSession, name: str) -> None:
    """Store ``name(email STRING) -> STRING`` returning the domain's web address."""
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {name}(email STRING)
        RETURNS STRING
        RETURN concat('https://www.', get(split(email, '@'), 1))
    """)


def create_site_type_function(spark: SparkSession, name: str) -> None:
    """Store ``name(email STRING) -> STRING`` labelling the email's domain suffix."""
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {name}(email STRING)
        RETURNS STRING
        RETURN CASE
          WHEN email LIKE '%.com' THEN '{SITE_TYPE_LABELS[".com"]}'
          WHEN email LIKE '%.org' THEN '{SITE_TYPE_LABELS[".org"]}'
          WHEN email LIKE '%.edu' THEN '{SITE_TYPE_LABELS[".edu"]}'
          ELSE concat('{UNKNOWN_SITE_PREFIX}', get(split(email, '@'), 1))
        END
    """)


def drop_function(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP FUNCTION IF EXISTS {name}")
