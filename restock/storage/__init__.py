"""Output storage: Parquet tables, CSV reports and document collections."""
