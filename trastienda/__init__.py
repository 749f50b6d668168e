"""Trastienda: incremental retail loads, a Parquet star schema and its reports, on PySpark."""

__version__ = "0.1.0"
