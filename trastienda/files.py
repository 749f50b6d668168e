"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that the catalog resolves it to the same location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return str(file_system.makeQualified(path))


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [str(status.getPath()) for status in file_system.globStatus(path) or []]


def make_dirs(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
