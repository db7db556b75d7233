"""Entry points for every job and report, as ``(spark, data_dir)`` functions over a directory of Parquet datasets.

Jobs that write tables use an isolated sandbox, so they can run on any data without affecting an
environment. A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL.
"""
