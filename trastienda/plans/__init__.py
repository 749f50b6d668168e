"""Batch jobs that load the warehouse, and the transformations they use."""
