"""Checks for defects in delivered files that would silently drop or duplicate votes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    count,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    sha2,
    split,
    substring_index,
    when,
)

from boothlog import schemas
from boothlog.functions.clock import parse_log_time
from boothlog.operators.joins import null_safe_join
from boothlog.sources.delivery import FIELD_SEPARATOR, is_log_path, split_lines
from boothlog.sources.scratch import stage


def quarantine_bad_lines(files: DataFrame) -> DataFrame:
    """Return a delivery's unusable files and the other files' malformed lines, each with a reason.

    A whole file is marked unreadable if any of its chunks is unreadable.
    """
    expected_count = len(schemas.LOG_LINE)
    field_count = col("field_count")
    timestamp = parse_log_time(substring_index("raw_line", FIELD_SEPARATOR, 1))
    line_error = (
        when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(timestamp.isNull(), "bad_datetime")
    )
    file_error = when(~is_log_path(col("file_path")), "bad_path").when(
        isnull("file_bytes"), "unreadable"
    )
    bad_files = (
        files.select("file_path", file_error.alias("reason")).dropna().distinct()
    )
    bad_files = stage(bad_files, "bad-files")
    return (
        split_lines(files)
        .withColumn("field_count", F.size(split("raw_line", FIELD_SEPARATOR)))
        .select(
            "file_path", "line_no", line_error.alias("reason"), field_count, "raw_line"
        )
        .filter(isnotnull("reason"))
        .join(bad_files, "file_path", "left_anti")
        .unionByName(bad_files, allowMissingColumns=True)
    )


def delivery_audit(files: DataFrame) -> DataFrame:
    """Report each file's size, likely encoding, line endings and the first file it duplicates."""
    content = col("file_bytes")
    text = col("file_bytes").cast("string")
    size = length(content).cast("long")
    charset = (
        when(~is_valid_utf8(text), "latin1")
        .when(length(text) == size, "ascii")
        .when(content.isNotNull(), "utf8")
    )
    has_trailing_newline = content.substr(-1, 1).isin(b"\n", b"\r")
    # Read the contents once and shuffle only their digests to find duplicates.
    file_metadata = stage(
        files.select(
            "file_path",
            size.alias("byte_count"),
            charset.alias("charset"),
            contains(content, lit(b"\r\n")).alias("has_crlf"),
            ((size > 0) & ~has_trailing_newline).alias("cut_ending"),
            when(size > 0, sha2(content, 256)).alias("digest"),
        ),
        "file-facts",
    )
    originals = (
        file_metadata.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("file_path").alias("original"), count("*").alias("files"))
        .filter("files > 1")
    )
    return null_safe_join(file_metadata, originals, ["digest"], "left").select(
        *("file_path", "byte_count", "charset", "has_crlf", "cut_ending"),
        nullif("original", "file_path").alias("copy_of"),
    )
