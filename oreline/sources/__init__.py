"""Data sources and sinks: CSV files, Parquet datasets and published tables."""
