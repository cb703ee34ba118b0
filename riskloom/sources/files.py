"""File system utilities backed by the Spark session's Hadoop configuration."""

from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system, creating parent directories as needed."""
    file_system, path = _get_filesystem_and_path(spark, source)
    file_system.mkdirs(_to_hadoop_path(spark, target).getParent())
    if not file_system.rename(path, _to_hadoop_path(spark, target)):
        raise OSError(f"Cannot rename {source} to {target}")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote during the current run."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    file_system.delete(path, True)


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Read the row group count from a Parquet file's footer."""
    file_system, path = _get_filesystem_and_path(spark, unquote(file_uri))
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, file_system.getConf())
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return reader.getRowGroups().size()


def _to_hadoop_path(spark: SparkSession, location: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = _to_hadoop_path(spark, location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
