"""Patterns across consecutive votes at a terminal: busy periods, peak hours and streaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    struct,
    to_date,
    zeroifnull,
)

from boothlog.functions.clock import SECONDS_PER_HOUR, epoch_seconds, seconds_between
from boothlog.operators.folds import running_count
from boothlog.operators.segments import segment_opened_by
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import is_counted_vote, per_log
from boothlog.plans.votes.file_order import vote_timeline

# A voter served within this many seconds of the previous one is assumed to have been queuing.
MAX_BACK_TO_BACK_SECONDS = 30
MIN_RUN_VOTES = 3


def is_back_to_back() -> Column:
    """Return whether a vote timeline row's idle time is within the back-to-back threshold."""
    return col("idle_seconds").between(0, MAX_BACK_TO_BACK_SECONDS).eqNullSafe(True)


@per_log
def busy_periods(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Find periods in which a terminal served at least three voters back to back."""
    votes = logs.by_position("vote_no").scan(
        vote_timeline(log, logs), run_no=segment_opened_by(~is_back_to_back())
    )
    periods = _find_long_runs(
        votes,
        min_by("typed_at", "vote_no").alias("started_at"),
        max_by("done_at", "vote_no").alias("ended_at"),
    )
    return periods.withColumn("busy_seconds", seconds_between("started_at", "ended_at"))


@per_log
def manual_release_streaks(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Find runs of at least three consecutive voters who were authorised manually."""
    votes = logs.by_position("vote_no").scan(
        vote_timeline(log, logs), run_no=running_count(~col("manual_release"))
    )
    return _find_long_runs(
        votes.filter("manual_release"),
        min_by("done_at", "vote_no").alias("first_done_at"),
        max_by("done_at", "vote_no").alias("last_done_at"),
    )


def _find_long_runs(votes: DataFrame, *aggregates: Column) -> DataFrame:
    runs = votes.groupBy("log_file_name", "run_no").agg(
        F.min("vote_no").alias("first_vote_no"), count("*").alias("votes"), *aggregates
    )
    return runs.filter(col("votes") >= MIN_RUN_VOTES).drop("run_no")


@per_log
def peak_hour_per_log(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Find the 60-minute window with the most votes per log and day.

    Each window starts at a vote. Ties are broken by the earliest start.
    """
    lines = log.filter(is_counted_vote() & isnotnull("datetime")).select(
        "log_file_name", "line_no", "datetime"
    )
    day_keys = ["log_file_name", "vote_date"]
    votes_per_second = (
        logs.by_position("line_no")
        .distinct(lines)
        .withColumn("vote_date", to_date("datetime"))
        .groupBy(*day_keys, epoch_seconds("datetime").alias("second"))
        .agg(count("*").alias("votes"), F.min("datetime").alias("start"))
    )

    # Each window partition has at most 86,400 rows. Subtracting two running totals takes one pass,
    # whereas a sliding frame would recompute the sum for every row.
    def cumulative_votes(offset: int) -> Column:
        window = Window.partitionBy(*day_keys).orderBy("second")
        return F.sum("votes").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    votes_in_hour = cumulative_votes(SECONDS_PER_HOUR - 1) - zeroifnull(
        cumulative_votes(-1)
    )
    return (
        votes_per_second.withColumn("in_hour", votes_in_hour)
        .groupBy(*day_keys)
        .agg(
            F.sum("votes").alias("votes"),
            F.max("in_hour").alias("peak_votes"),
            max_by("start", struct("in_hour", -col("second"))).alias("peak_start"),
        )
    )
