"""Data quality checks for constraints that Parquet cannot enforce, and feed and fact audits."""
