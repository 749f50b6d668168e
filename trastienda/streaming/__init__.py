"""Streaming jobs that read from a landing directory and incrementally update a table.

The jobs use no event-time watermarks because late rows must never be dropped. Dimension-sized
state is kept in Spark's state store. State that grows with the feed is kept in warehouse tables,
and each micro-batch reads only the subset that its rows can affect.
"""
