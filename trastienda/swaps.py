"""Detect tables left incomplete by an application killed during a partition overwrite."""

import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trastienda.files import glob_paths

# Spark stages completed partitions here until it swaps them into the table.
_STAGED_PARTITION_GLOB = ".spark-staging-*/*=*"

_LOCKS: dict[str, threading.RLock] = {}


class IncompleteSwapError(RuntimeError):
    """An application was killed during a partition swap, so some partitions may be missing."""

    def __init__(self, partitions: Sequence[str]):
        super().__init__(
            f"A killed rewrite left {', '.join(partitions)}. If a _SUCCESS file lies beside these"
            " folders, put them in place of the table's folders of the same name; otherwise"
            " discard them. Then run the job again."
        )


def get_table_lock(path: str) -> threading.RLock:
    """Return the in-process lock that serializes access to the table at an absolute path."""
    return _LOCKS.setdefault(path, threading.RLock())


def require_whole(spark: SparkSession, table_glob: str) -> None:
    """Raise `IncompleteSwapError` if a table matching `table_glob` has orphaned staged partitions.

    Rechecks under the table lock so that a swap in progress on another thread can finish first.
    """
    for table_path in {
        path.rsplit("/", 2)[0]
        for path in glob_paths(spark, f"{table_glob}/{_STAGED_PARTITION_GLOB}")
    }:
        with get_table_lock(table_path):
            if orphaned_partitions := glob_paths(
                spark, f"{table_path}/{_STAGED_PARTITION_GLOB}"
            ):
                raise IncompleteSwapError(orphaned_partitions)
