"""Lakeshelf: lakehouse data engineering on stock Apache Spark.

The library loads raw files into tables, reshapes nested records, applies
row-level changes and change feeds, keeps numbered table versions on plain
Parquet, and runs incremental bronze/silver/gold pipelines with Structured
Streaming.  Every job is a DataFrame plan that Spark distributes; table rows
never pass through the Spark driver or a Python UDF.
"""

from lakeshelf.session import build_session, workspace

__all__ = ["build_session", "workspace"]
