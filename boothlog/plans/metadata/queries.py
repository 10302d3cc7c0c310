"""Entry points that run the metadata queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.metadata import announcements, header, places
from boothlog.sources.tables import read_log, read_table


def log_header_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's first announced metadata values after the start of election day."""
    return header.log_header_metadata(read_log(spark, data_dir))


def metadata_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all metadata announcements, including keyword matches with no parsable value."""
    return announcements.metadata_announcements(read_log(spark, data_dir))


def fill_metadata_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill metadata onto every log line."""
    return announcements.fill_metadata_in_file_order(read_log(spark, data_dir))


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's metadata versions with their effective line ranges."""
    return announcements.metadata_history(read_log(spark, data_dir))


def file_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs whose announced location differs from their file name."""
    return announcements.file_name_mismatches(read_log(spark, data_dir))


def link_logs_to_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logs to registered sections by their announcements, falling back to the file name."""
    return places.link_logs_to_sections(
        read_log(spark, data_dir), read_table(spark, data_dir, "polling_sections")
    )
