"""Entry points that run the data quality plans on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.quality import checks, deliveries, losses, profiles, repeats
from boothlog.plans.votes.derived import derive_statistics, derive_votes
from boothlog.sources.tables import read_log, read_table


def check_one_marker_per_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the votes that do not have exactly one completion message."""
    return checks.check_one_marker_per_vote(derive_votes(spark, data_dir))


def section_file_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections with multiple source files and count the votes merged by ID collisions."""
    return checks.section_file_collisions(derive_votes(spark, data_dir))


def explain_missed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed votes included in the statistics, and those dropped by reason."""
    return losses.explain_missed_votes(derive_votes(spark, data_dir))


def repair_garbled_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded logs with mojibake fixed in files that were delivered as UTF-8."""
    return losses.repair_garbled_logs(read_log(spark, data_dir))


def statistics_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes by state, day, attempts and success, and nulls per column."""
    return profiles.statistics_profile(derive_statistics(spark, data_dir))


def log_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each loaded log's time range and its missing, duplicate and undated lines."""
    return profiles.log_inventory(read_log(spark, data_dir))


def log_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per field and table partition to detect conversion errors."""
    return profiles.log_null_profile(read_log(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct line hashes and serials per state."""
    return profiles.approx_distinct_events(read_log(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivered files for encoding, truncation and exact duplicates."""
    return deliveries.delivery_audit(read_table(spark, data_dir, "log_files"))


def unique_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated log events."""
    return repeats.unique_log_events(read_log(spark, data_dir))


def overlapping_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of logs that share events."""
    return repeats.overlapping_logs(read_log(spark, data_dir))
