"""Queries that backfill each streaming table by replaying its source table as a stream."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.sources.scratch import create_scratch_folder
from boothlog.sources.tables import read_table
from boothlog.streaming import files, lines, reports
from boothlog.streaming.base import LiveTable
from boothlog.streaming.feeds import replay_table


def stream_convert_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log files to the typed log incrementally as they arrive."""
    return _backfill(spark, data_dir, files.LiveTypedLog)


def stream_vote_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-vote statistics as files arrive."""
    return _backfill(spark, data_dir, files.LiveVoteStatistics)


def stream_vote_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline of completed votes, handling late, out-of-order and duplicate lines."""
    return _backfill(spark, data_dir, lines.LiveVoteTimeline)


def stream_votes_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed votes per state and 15-minute window."""
    return _backfill(spark, data_dir, lines.LiveVotesPerWindow)


def stream_terminal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize activity by terminal serial number."""
    return _backfill(spark, data_dir, lines.LiveTerminalSessions)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for logs with at least five errors in a 10-minute window."""
    return _backfill(spark, data_dir, lines.LiveErrorBursts)


def stream_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest line and power source for each log."""
    return _backfill(spark, data_dir, lines.LiveLogStatus)


def stream_votes_after_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error to the votes counted in the same log within the next five minutes."""
    return _backfill(spark, data_dir, lines.LiveVotesAfterErrors)


def stream_official_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress of the official count per state and round."""
    sections = read_table(spark, data_dir, "polling_sections")
    return _backfill(spark, data_dir, reports.LiveOfficialProgress, sections)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table_cls: type[LiveTable],
    *static_dfs: DataFrame
) -> DataFrame:
    table = table_cls(spark, create_scratch_folder(spark, "live"), *static_dfs)
    return table.catch_up(replay_table(spark, data_dir, table_cls.source))
