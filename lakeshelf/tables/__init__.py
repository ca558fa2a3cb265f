"""Tables: numbered versions on Parquet, and catalog schemas, tables and views."""
