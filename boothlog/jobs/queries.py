"""Queries that run the batch jobs on input tables, writing to the session's scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, zeroifnull

from boothlog.functions.clock import epoch_seconds
from boothlog.jobs import exports, inspection, stages, updates
from boothlog.plans.votes.derived import derive_statistics, derive_votes
from boothlog.sources.datasets import (
    COPIED_LOG,
    STATISTICS,
    STATISTICS_BY_STATE,
    TYPED_LOG,
    VOTES,
    write_table,
)
from boothlog.sources.raw_files import is_arrow_supported
from boothlog.sources.scratch import create_scratch_folder
from boothlog.sources.tables import read_log, read_table, table_path
from boothlog.sources.unpack import unpack_logs


def convert_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw text files to a typed log partitioned by round and state."""
    typed_dir = create_scratch_folder(spark, "typed-log")
    stages.convert_delivery(spark, _prepare_delivery(spark, data_dir), typed_dir)
    return TYPED_LOG.read(spark, typed_dir)


def extract_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract votes from the loaded logs and write them partitioned by round, state and zone."""
    return VOTES.read(spark, _materialize_votes(spark, data_dir))


def vote_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per vote with seconds per phase, attempts, outcome and terminal."""
    statistics_dir = create_scratch_folder(spark, "statistics")
    stages.write_statistics(spark, _materialize_votes(spark, data_dir), statistics_dir)
    return STATISTICS.read(spark, statistics_dir)


def logs_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the raw files and return the per-vote statistics."""
    output_dir = create_scratch_folder(spark, "stages")
    stages.run_all_stages(spark, _prepare_delivery(spark, data_dir), output_dir)
    return STATISTICS.read(spark, stages.StageFolders.below(output_dir).statistics)


def merge_resent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the loaded logs and return the outcome for each log."""
    delivery = table_path(data_dir, "log_files")
    return updates.merge_delivery(
        spark, delivery, _materialize_typed_log(spark, data_dir)
    )


def refresh_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statistics for the loaded logs, then incrementally refresh them with the delivery."""
    typed_dir = _materialize_typed_log(spark, data_dir)
    statistics_dir = create_scratch_folder(spark, "statistics")
    updates.build_statistics(spark, typed_dir, statistics_dir)
    updates.refresh_statistics(
        spark, table_path(data_dir, "log_files"), typed_dir, statistics_dir
    )
    return STATISTICS_BY_STATE.read(spark, statistics_dir)


def current_official_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current turnout table in two batches, newer reports first, and return it."""
    reports = read_table(spark, data_dir, "official_counts")
    published_seconds = epoch_seconds("published_at")
    cutoff = reports.agg(zeroifnull(avg(published_seconds))).first()[0]
    table = updates.OfficialCounts(
        spark, create_scratch_folder(spark, "official-counts")
    )
    table.load(reports.filter(published_seconds >= cutoff))
    table.load(reports.filter(published_seconds < cutoff))
    return table.read()


def mark_log_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each log's vote lines as TSV, with an alternating marker and the log's header."""
    return exports.export_marked_votes(
        spark, _log_path(data_dir), create_scratch_folder(spark, "export")
    )


def daily_log_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily metadata for each log."""
    return exports.write_daily_metadata(
        spark, _log_path(data_dir), create_scratch_folder(spark, "metadata")
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of the delivery's malformed lines and unusable files."""
    delivery = table_path(data_dir, "log_files")
    return exports.write_quarantine(
        spark, delivery, create_scratch_folder(spark, "quarantine")
    )


def audit_sample_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible 5% sample of each partition's logs and write their lines for an audit."""
    return exports.write_audit_sample(
        spark, _log_path(data_dir), create_scratch_folder(spark, "audit")
    )


def scan_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's raw log lines with all fields as strings."""
    return inspection.scan_delivery(spark, _prepare_delivery(spark, data_dir))


def sample_typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 10% sample of rows from the loaded logs."""
    return inspection.preview_typed_log(spark, _log_path(data_dir))


def completed_votes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed votes per state and round in the materialized votes."""
    return inspection.count_completed_votes(spark, _materialize_votes(spark, data_dir))


def unattributed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote rows that could not be attributed to a round."""
    return inspection.show_unattributed_rows(derive_votes(spark, data_dir))


def check_votes_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each section has at most 500 votes per round."""
    return inspection.report_votes_per_section_check(derive_statistics(spark, data_dir))


def check_time_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each section's total vote time fits between its first and last event."""
    return inspection.report_time_bound_check(derive_statistics(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the results of all quality checks on the votes and their statistics."""
    root = create_scratch_folder(spark, "quality")
    stage_dirs = stages.StageFolders.below(root)
    write_table(derive_votes(spark, data_dir), stage_dirs.votes)
    stages.write_statistics(spark, stage_dirs.votes, stage_dirs.statistics)
    return inspection.write_quality_report(
        spark, stage_dirs.votes, stage_dirs.statistics, f"{root}/report"
    )


def _log_path(data_dir: str) -> str:
    return table_path(data_dir, "terminal_log")


def _prepare_delivery(spark: SparkSession, data_dir: str) -> str:
    """Unpack the delivery and return its path, or the packed table's path if unpacking fails."""
    delivery_dir = create_scratch_folder(spark, "delivery")
    files = read_table(spark, data_dir, "log_files")
    if (
        is_arrow_supported(spark, delivery_dir)
        and not unpack_logs(files, delivery_dir).failed
    ):
        return delivery_dir
    return table_path(data_dir, "log_files")


def _materialize_votes(spark: SparkSession, data_dir: str) -> str:
    votes_dir = create_scratch_folder(spark, "votes")
    stages.write_votes(spark, _log_path(data_dir), votes_dir)
    return votes_dir


def _materialize_typed_log(spark: SparkSession, data_dir: str) -> str:
    typed_dir = create_scratch_folder(spark, "typed-log")
    COPIED_LOG.write(read_log(spark, data_dir), typed_dir)
    return typed_dir
