"""Fault injection helpers for failing a job between its writes."""

from collections.abc import Callable
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from trastienda.tables.declaration import Table
from trastienda.warehouse.store import Warehouse


class Stopped(Exception):
    pass


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that raises right after the first write for each table and write mode."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark,
            warehouse.location,
            warehouse.name,
            warehouse.period,
            warehouse.clock,
        )
        self.stops: set[tuple[str, str]] = set()

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        super()._write(table, df, mode)
        if (table.name, mode) not in self.stops:
            self.stops.add((table.name, mode))
            raise Stopped


def run_with_restarts(warehouse: Warehouse, job: Callable[[Warehouse], object]) -> int:
    """Retry a job under fault injection until it succeeds, and return the number of restarts."""
    faulty_warehouse = FaultInjectingWarehouse(warehouse)
    for restarts in count():
        try:
            job(faulty_warehouse)
            return restarts
        except Stopped:
            continue
        except StreamingQueryException as exc:
            if Stopped.__name__ not in str(exc):
                raise
