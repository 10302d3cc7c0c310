"""Incident detection within each log: power outages, errors and clock regressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, when

from boothlog.functions.clock import ordinal_micros, seconds_between
from boothlog.operators.catch_up import find_first_reaching_target
from boothlog.operators.folds import forward_fill, previous_value, running_max
from boothlog.operators.segments import segment_closed_by
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import (
    is_step_in,
    is_election_application,
    is_counted_vote,
    is_error,
    is_vote_step,
    per_log,
    step_name,
    switches_to_battery,
)


@per_log
def battery_intervals(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Return each on-battery interval with its vote count. Open intervals have a null end."""
    order = logs.by_position("line_no")
    lines = log.filter(switches_to_battery().isNotNull() | is_counted_vote()).select(
        "log_file_name",
        "line_no",
        "datetime",
        switches_to_battery().alias("to_battery"),
    )
    to_battery = col("to_battery")
    segmented = order.scan(
        order.distinct(lines),
        stretch=segment_closed_by(~to_battery),
        was_on_battery=forward_fill(to_battery, inclusive=False),
    )
    started_at = min_by("datetime", "line_no")
    ended_at = F.max(when(~to_battery, col("datetime")))
    return (
        segmented.filter(to_battery | col("was_on_battery"))
        .groupBy("log_file_name", "stretch")
        .agg(
            F.min("line_no").alias("start_line"),
            F.max(when(~to_battery, col("line_no"))).alias("end_line"),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            seconds_between(started_at, ended_at).alias("battery_seconds"),
            count_if(to_battery.isNull()).alias("votes"),
        )
        .drop("stretch")
    )


@per_log
def error_context(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Return each error line with the previous vote step and the next completed vote."""
    forward = logs.by_position("line_no")
    backward = logs.by_position("line_no", backward=True)
    lines = log.filter(is_error() | is_vote_step()).select(
        *("log_file_name", "line_no", "datetime"),
        is_error().alias("is_error"),
        when(is_error(), col("operation")).alias("operation"),
        when(is_election_application(), step_name()).alias("step"),
    )
    with_previous_step = forward.scan(
        forward.distinct(lines),
        previous_step=forward_fill(col("step"), inclusive=False),
    )
    completion = when(is_step_in("DONE"), struct("line_no", "datetime"))
    with_next_completion = backward.scan(
        with_previous_step.filter(col("is_error") | is_step_in("DONE")),
        next_done=forward_fill(completion, inclusive=False),
    )
    return with_next_completion.filter("is_error").select(
        *("log_file_name", "line_no", "datetime", "operation", "previous_step"),
        col("next_done.line_no").alias("next_done_line"),
        seconds_between("datetime", "next_done.datetime").alias("seconds_to_next_vote"),
    )


@per_log
def clock_regressions(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Return each line timestamped before its predecessor and the line where the clock recovers."""
    order = logs.by_position("line_no")
    timestamp = col("datetime")
    previous_at = col("previous_at")
    lines = order.distinct(
        log.filter(timestamp.isNotNull()).select("log_file_name", "line_no", timestamp)
    )
    lagged = order.scan(
        lines,
        previous_line_no=previous_value(col("line_no")),
        previous_at=previous_value(timestamp),
        furthest_at=running_max(timestamp, inclusive=False),
    )
    is_regression = timestamp < previous_at
    # Recovery requires an increase from below the running maximum; monotonic logs never have one.
    is_recovery_candidate = (timestamp > previous_at) & (
        previous_at < col("furthest_at")
    )
    candidates = lagged.filter(is_regression | is_recovery_candidate).withColumns(
        {
            "clock": ordinal_micros(timestamp),
            "goal": when(is_regression, ordinal_micros(previous_at)),
        }
    )
    return find_first_reaching_target(
        candidates, logs, "line_no", "clock", "goal"
    ).select(
        *("log_file_name", "line_no", "datetime", "previous_line_no", "previous_at"),
        seconds_between(timestamp, previous_at).alias("seconds_back"),
        col("reached_at").alias("recovered_line_no"),
    )
