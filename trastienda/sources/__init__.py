"""Definitions of the four source systems, and readers for their tables and files."""
