"""Entry points that run the voting process queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.process import flow, readings, refusals, steps
from boothlog.sources.tables import read_log


def vote_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps that violate the expected order within a vote."""
    return steps.vote_order_violations(read_log(spark, data_dir))


def vote_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct step sequences that votes follow."""
    return steps.vote_path_variants(read_log(spark, data_dir))


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions between consecutive steps and their durations."""
    return steps.step_transitions(read_log(spark, data_dir))


def expected_time_to_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining time and number of transitions from each step of a vote."""
    return steps.expected_time_to_completion(step_transitions(spark, data_dir))


def biometric_attempt_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the voters who reach each fingerprint attempt and those who succeed on it."""
    return steps.biometric_attempt_funnel(read_log(spark, data_dir))


def fingerprint_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise accepted and rejected fingerprint match scores per terminal model and attempt."""
    return readings.fingerprint_scores(read_log(spark, data_dir))


def office_choice_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long voters take to make a selection for each office."""
    return steps.office_choice_times(read_log(spark, data_dir))


def busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a terminal served voters back to back."""
    return flow.busy_periods(read_log(spark, data_dir))


def manual_release_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive voters who were authorised manually."""
    return flow.manual_release_streaks(read_log(spark, data_dir))


def peak_hour_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per log and voting day."""
    return flow.peak_hour_per_log(read_log(spark, data_dir))


def turned_away_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled and not-found voter identifications and sum the time lost to them."""
    return refusals.turned_away_voters(read_log(spark, data_dir))
