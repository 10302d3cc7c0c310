"""Dataset exports for analysts and downstream tools."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boothlog.plans.metadata.announcements import daily_log_metadata
from boothlog.plans.quality.deliveries import quarantine_bad_lines
from boothlog.plans.quality.profiles import PARTITION_COLUMNS, audit_sample, log_sizes
from boothlog.plans.votes.marking import mark_log_votes
from boothlog.sources.datasets import TYPED_LOG, write_table
from boothlog.sources.delivery import read_files
from boothlog.sources.scratch import stage

# UTF-8 with a header. A field is quoted only if it is empty or contains a tab, quote or newline.
TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_marked_votes(
    spark: SparkSession, typed_dir: str, export_dir: str
) -> DataFrame:
    """Export the marked vote lines as TSV and return them.

    Reading the part files in name order yields each log's lines in their original order.
    """
    marked_df = mark_log_votes(TYPED_LOG.read(spark, typed_dir))
    sorted_df = marked_df.orderBy("log_file_name", "line_no")
    sorted_df.write.mode("overwrite").options(**TSV_OPTIONS).csv(export_dir)
    return marked_df


def write_daily_metadata(
    spark: SparkSession, typed_dir: str, metadata_dir: str
) -> DataFrame:
    """Write daily metadata for each log, sorted to enable data skipping on lookups."""
    metadata_df = daily_log_metadata(TYPED_LOG.read(spark, typed_dir))
    return write_table(
        metadata_df.sortWithinPartitions("log_date", "log_file_name"), metadata_dir
    )


def look_up_metadata(
    spark: SparkSession, metadata_dir: str, log_date: datetime.date, log_file_name: str
) -> DataFrame:
    """Return a log's metadata for ``log_date``, or no rows if it has no lines on that date."""
    predicate = (col("log_date") == log_date) & (col("log_file_name") == log_file_name)
    return spark.read.parquet(metadata_dir).filter(predicate)


def write_quarantine(
    spark: SparkSession, delivery: str, quarantine_dir: str
) -> DataFrame:
    """Write a delivery's malformed lines and unusable files to a quarantine table."""
    return write_table(
        quarantine_bad_lines(read_files(spark, delivery)), quarantine_dir
    )


def write_audit_sample(
    spark: SparkSession,
    typed_dir: str,
    sample_dir: str,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample whole logs for an audit. Write the manifest to ``logs`` and the rows to ``lines``."""
    log = TYPED_LOG.read(spark, typed_dir)
    sizes = stage(log_sizes(log), "sizes")
    sampled_logs = write_table(audit_sample(sizes, one_in, seed), f"{sample_dir}/logs")
    lines = log.join(sampled_logs, [*PARTITION_COLUMNS, "log_file_name"], "left_semi")
    TYPED_LOG.write(lines, f"{sample_dir}/lines")
    return sampled_logs
