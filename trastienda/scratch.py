"""Checkpointing and staging of intermediate data on shared storage, to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trastienda.files import make_dirs, resolve_hadoop_path

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="trastienda-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate their lineage, for results that the caller reads later."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder at a `new_scratch_path`, yield it, and delete only that folder on exit."""
    folder = new_scratch_path(spark, purpose)
    make_dirs(spark, folder)
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, codec: str | None = None) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    Staged data is only valid inside the `with` block. It is unaffected by overwrites of its source
    tables and gives Spark accurate size statistics for join planning. `codec` defaults to the
    session's compression codec.
    """
    with scratch_folder(spark, "staging") as folder:

        def stage(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            rows.write.parquet(path, compression=codec)
            return spark.read.schema(rows.schema).parquet(path)

        yield stage
