"""Vote segmentation by line number, robust to timestamp ties, clock errors and duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    max_by,
    min_by,
    when,
)

from boothlog.functions.clock import seconds_between
from boothlog.functions.text import contains_any_keyword
from boothlog.operators.folds import forward_fill, previous_value
from boothlog.operators.segments import segment_closed_by
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import (
    is_step_in,
    is_election_application,
    is_vote_message,
    per_log,
    step_name,
)
from boothlog.plans.votes.extraction import ANNOUNCED_SECTION_KEY
from boothlog.vocabulary import ANNOUNCEMENTS, ATTEMPT_STEPS


@per_log
def vote_steps(
    log: DataFrame, logs: GroupSpec, with_section: bool = False
) -> DataFrame:
    """Return deduplicated vote steps with ``vote_no`` and the previous step.

    On a vote's first row, ``previous_step`` is null, while ``previous_at`` holds the previous
    vote's completion time. ``with_section`` adds the state and the most recently announced round,
    zone and section.
    """
    tags = [
        tag
        for tag in ANNOUNCEMENTS
        if with_section and tag.name in ANNOUNCED_SECTION_KEY
    ]
    ordering = logs.by_position("line_no")
    message = col("operation")
    is_relevant = is_election_application() & (
        is_vote_message() | contains_any_keyword(message, tags)
    )
    lines = ordering.distinct(
        log.filter(is_relevant).select(
            *("log_file_name", "line_no", "datetime"),
            step_name().alias("step"),
            *(["uf"] if with_section else []),
            *(tag.stated(message).alias(tag.name) for tag in tags),
        )
    )
    if with_section:
        forward_fills = {tag.name: forward_fill(col(tag.name)) for tag in tags}
        lines = ordering.scan(lines, **forward_fills).filter(isnotnull("step"))
    return ordering.scan(
        lines,
        vote_no=segment_closed_by(is_step_in("DONE")),
        previous_step=previous_value(when(~is_step_in("DONE"), col("step"))),
        previous_at=previous_value(col("datetime")),
    )


@per_log
def with_closed_flag(steps: DataFrame, logs: GroupSpec) -> DataFrame:
    """Add a ``closed`` flag indicating whether each step belongs to a completed vote."""
    with_counts = logs.with_totals(steps, completed=count_if(is_step_in("DONE")))
    return with_counts.withColumn("closed", col("vote_no") < col("completed")).drop(
        "completed"
    )


@per_log
def segment_in_file_order(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Return deduplicated steps with votes numbered from 0. Only a log's last vote can be open."""
    steps = with_closed_flag(vote_steps(log, logs), logs)
    return steps.select(
        "log_file_name", "line_no", "datetime", "step", "vote_no", "closed"
    )


@per_log
def vote_timeline(
    log: DataFrame, logs: GroupSpec, with_section: bool = False
) -> DataFrame:
    """Return one row per completed vote, separating voter service time from idle time.

    If a vote has several identifications, the last is used because earlier ones were cancelled.
    ``with_section`` adds the section and round as of the vote's completion.
    """

    def last_step_timestamp(step: str) -> Column:
        return max_by("datetime", when(is_step_in(step), col("line_no")))

    votes = (
        vote_steps(log, logs, with_section=with_section)
        .groupBy("log_file_name", "vote_no")
        .agg(
            last_step_timestamp("TYPED").alias("typed_at"),
            last_step_timestamp("ENABLED").alias("enabled_at"),
            last_step_timestamp("DONE").alias("done_at"),
            count_if(is_step_in(*ATTEMPT_STEPS)).alias("attempts"),
            bool_or(is_step_in("MANUAL")).alias("manual_release"),
            bool_or(is_step_in("DONE")).alias("closed"),
            min_by("previous_at", "line_no").alias("free_since"),
            *(
                max_by(name, "line_no").alias(name)
                for name in ANNOUNCED_SECTION_KEY
                if with_section
            ),
        )
    )
    durations = {
        "service_seconds": seconds_between("typed_at", "done_at"),
        "booth_seconds": seconds_between("enabled_at", "done_at"),
        "idle_seconds": seconds_between("free_since", "typed_at"),
    }
    return votes.filter("closed").withColumns(durations).drop("closed", "free_since")
