"""Readers for delivered log files and their lines.

A delivery is either a folder of ``TURNO_UF/NAME.csv`` files or the same files packed into a table
(a path that ends in ``.parquet``, one row per file). Both are read as ``file_path, file_bytes``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    lit,
    posexplode,
    raise_error,
    replace,
    split,
    substring_index,
)

from boothlog import schemas
from boothlog.sources.chunks import read_chunks
from boothlog.sources.raw_files import list_folder, list_subfolders

LOG_ENCODING = "ISO-8859-1"
FIELD_SEPARATOR = "\t"

_LOG_PATH_PATTERN = r"\A[^/_]*_[^/_]*/[^/]*\.csv\z"


def is_log_path(path: Column) -> Column:
    """Check whether a relative path matches ``TURNO_UF/NAME.csv``."""
    return path.rlike(_LOG_PATH_PATTERN)


def top_level_directory(path: Column | str) -> Column:
    """Extract the first component of a relative path."""
    return substring_index(path, "/", 1)


def is_packed(delivery_path: str) -> bool:
    """Check whether the delivery is a Parquet table rather than a folder of raw files."""
    return delivery_path.rstrip("/").endswith(".parquet")


def list_directories(spark: SparkSession, delivery_path: str) -> list[str]:
    """List the delivery's ``TURNO_UF`` directory names, one per round and state."""
    if is_packed(delivery_path):
        logs_df = read_packed(spark, delivery_path).filter(
            is_log_path(col("file_path"))
        )
        return sorted(
            row[0]
            for row in logs_df.select(top_level_directory("file_path"))
            .distinct()
            .collect()
        )
    return [
        name for name in list_subfolders(spark, delivery_path) if name.count("_") == 1
    ]


def read_packed(spark: SparkSession, delivery_path: str) -> DataFrame:
    """Read a packed delivery as one row per file, without filtering by path."""
    return (
        spark.read.schema(schemas.LOG_FILES).parquet(delivery_path).drop("received_at")
    )


def read_files(spark: SparkSession, delivery_path: str) -> DataFrame:
    """Read all delivered files, regardless of name or size, as one row per file or chunk.

    ``file_bytes`` is null for unreadable content. For folder deliveries, only log files are opened.
    """
    if is_packed(delivery_path):
        return read_packed(spark, delivery_path)
    listing_df = list_folder(spark, delivery_path)
    is_log = is_log_path(col("file_path"))
    non_logs_df = listing_df.filter(~is_log).select("file_path")
    return read_chunks(listing_df.filter(is_log), delivery_path).unionByName(
        non_logs_df, allowMissingColumns=True
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split log files or chunks into one ``file_path, line_no, raw_line`` row per non-blank line.

    Lines end at LF, CRLF or CR. Blank lines count towards ``line_no``.
    """
    text = decode("file_bytes", LOG_ENCODING)
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    line_offset = (
        col("lines_before")
        if "lines_before" in files_df.columns
        else lit(0).cast("long")
    )
    lines_df = files_df.filter(is_log_path(col("file_path"))).select(
        "file_path",
        line_offset.alias("before"),
        posexplode(split(text, "\n")).alias("index", "raw_line"),
    )
    line_no = (col("before") + col("index") + 1).alias("line_no")
    return lines_df.filter(col("raw_line").rlike(r"[^ \t]")).select(
        "file_path", line_no, "raw_line"
    )


def read_lines(
    spark: SparkSession, delivery_path: str, directory: str | None = None
) -> DataFrame:
    """Read a delivery, or one of its directories, in the format returned by :func:`split_lines`.

    For folder deliveries, an unreadable log fails the job to prevent silent data loss.
    """
    if is_packed(delivery_path):
        files_df = read_packed(spark, delivery_path)
        if directory is not None:
            files_df = files_df.filter(top_level_directory("file_path") == directory)
        return split_lines(files_df)
    logs_df = list_folder(spark, delivery_path, directory).filter(
        is_log_path(col("file_path"))
    )
    content = coalesce("file_bytes", raise_error(col("error")))
    return split_lines(
        read_chunks(logs_df, delivery_path).withColumn("file_bytes", content)
    )
