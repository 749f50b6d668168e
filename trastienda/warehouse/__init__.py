"""Warehouse storage: tables, views, watermarks, the error table and the calendar."""
