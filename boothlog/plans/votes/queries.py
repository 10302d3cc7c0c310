"""Entry points that run the vote queries against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.logs import apply_per_log
from boothlog.plans.votes import events, extraction, file_order, marking, statistics
from boothlog.sources.scratch import stage
from boothlog.sources.tables import read_log, read_table


def completed_vote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of votes with exactly one completion message."""
    log = read_log(spark, data_dir)
    return apply_per_log(log, extraction.extract_votes, extraction.completed_vote_rows)


def segment_by_start_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each section's votes using the vote start marker."""
    votes = extraction.extract_votes(read_log(spark, data_dir))
    pruned_votes = votes.drop("modelo_urna", "municipio", "vote_local_id")
    return extraction.segment_by_start_marker(stage(pruned_votes, "votes"))


def segment_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment logs into votes by line number."""
    return file_order.segment_in_file_order(read_log(spark, data_dir))


def vote_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service, booth and idle time for each completed vote."""
    return file_order.vote_timeline(read_log(spark, data_dir))


def vote_statistics_by_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vote statistics unaffected by timestamp ties or a section's other files."""
    return statistics.vote_statistics_by_log(read_log(spark, data_dir))


def event_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's phase and the seconds elapsed since the previous line."""
    return marking.event_deltas(read_log(spark, data_dir))


def first_typed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten voter identifications in each log."""
    return marking.first_typed_ids(read_log(spark, data_dir))


def event_segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the vote segmentation and phase timing logic to visit and purchase events."""
    return events.event_segment_statistics(read_table(spark, data_dir, "events"))
