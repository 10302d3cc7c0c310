"""File system helpers that use the Hadoop API to support any storage Spark can write to."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as output_stream:
        output_stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by :func:`create_temp_folder`. Ignore any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def commit_folder(spark: SparkSession, temp_path: str, final_path: str) -> None:
    """Rename a fully written folder to its final path, atomically where supported."""
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, final_path)[1]):
        raise OSError(f"{temp_path} could not be renamed to {final_path}")


def create(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(
    spark: SparkSession, folder: str, pattern: str, only_folders: bool = False
) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in fs.globStatus(hadoop_path) or ()
        if not only_folders or status.isDirectory()
    )
