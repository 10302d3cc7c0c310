"""Analysis of the step sequence within each vote."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from boothlog import vocabulary
from boothlog.functions.clock import seconds_between
from boothlog.functions.text import any_of, empty_as_null
from boothlog.operators.folds import previous_value
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import is_step_in, apply_per_log, per_log, is_step_message
from boothlog.plans.votes.file_order import vote_steps, with_closed_flag
from boothlog.sources.scratch import stage

# Valid immediate predecessors of each step. A terminal may return to AWAIT at any time.
ALLOWED_PREDECESSORS = {
    "TYPED": ("AWAIT",),
    "ATTEMPT1": ("TYPED",),
    "ATTEMPT2": ("ATTEMPT1",),
    "ATTEMPT3": ("ATTEMPT2",),
    "ATTEMPT4": ("ATTEMPT3",),
    "MANUAL": ("ATTEMPT4",),
    "ENABLED": ("TYPED", *vocabulary.ATTEMPT_STEPS, "MANUAL"),
    "DONE": ("ENABLED",),
}


def vote_order_violations(log: DataFrame) -> DataFrame:
    """Return the steps that violate the expected order, including those in incomplete votes."""
    is_valid_transition = is_step_in("AWAIT") | any_of(
        is_step_in(step) & col("previous_step").isin(*predecessors)
        for step, predecessors in ALLOWED_PREDECESSORS.items()
    )
    return (
        vote_steps(log)
        .where(~is_valid_transition.eqNullSafe(True))
        .select(
            "log_file_name", "line_no", "vote_no", "datetime", "step", "previous_step"
        )
    )


def vote_path_variants(log: DataFrame) -> DataFrame:
    """Return each distinct step sequence with its frequency and mean duration."""
    variants = stage(
        _build_vote_paths(log)
        .groupBy("step_path")
        .agg(
            F.count("*").alias("votes"),
            avg(seconds_between("first_at", "last_at")).alias("mean_seconds"),
        ),
        "variants",
    )
    share = col("votes") / variants.select(F.sum("votes")).scalar()
    return variants.select(
        "step_path", "votes", share.alias("vote_share"), "mean_seconds"
    )


@per_log
def _build_vote_paths(log: DataFrame, logs: GroupSpec) -> DataFrame:
    def concat_subpaths(subpaths: DataFrame, *block_keys: Column) -> DataFrame:
        ordered = sort_array(collect_list(struct("line_no", "step_path")))
        return subpaths.groupBy("log_file_name", "vote_no", *block_keys).agg(
            F.min("line_no").alias("line_no"),
            array_join(ordered["step_path"], ">").alias("step_path"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )

    subpaths = vote_steps(log, logs).withColumns(
        {
            "step_path": col("step"),
            "first_at": col("datetime"),
            "last_at": col("datetime"),
        }
    )
    if logs.split:
        # Pre-aggregate by block so an unterminated vote sends only its subpaths to a single task.
        subpaths = concat_subpaths(subpaths, logs.block_of(col("line_no")))
    return concat_subpaths(subpaths)


def step_transitions(log: DataFrame) -> DataFrame:
    """Return the count, probability and mean duration of each transition in completed votes."""
    seconds = seconds_between("previous_at", "datetime")
    transitions = (
        apply_per_log(log, vote_steps, with_closed_flag)
        .where(col("closed") & isnotnull("previous_step"))
        .groupBy(col("previous_step").alias("from_step"), col("step").alias("to_step"))
        .agg(
            F.count("*").alias("moves"),
            avg(when(seconds >= 0, seconds)).alias("mean_seconds"),
        )
    )
    probability = col("moves") / F.sum("moves").over(Window.partitionBy("from_step"))
    return transitions.select(
        "from_step",
        "to_step",
        "moves",
        probability.alias("probability"),
        "mean_seconds",
    )


def expected_time_to_completion(transitions: DataFrame) -> DataFrame:
    """Return the expected seconds and transitions left per step, including retries and restarts.

    The transitions, at most one per pair of the nine steps, form a Markov chain with DONE as its
    absorbing state. The expected values solve ``(I - P) x = cost``.
    """

    def solve_markov_chain(pdf: pd.DataFrame) -> pd.DataFrame:
        steps = pd.Index(sorted({*pdf["from_step"], *pdf["to_step"]}))
        source, target = (
            steps.get_indexer(pdf[column]) for column in ("from_step", "to_step")
        )
        coefficients = np.eye(len(steps))
        costs = np.zeros((len(steps), 2))
        coefficients[source, target] -= pdf["probability"]
        np.add.at(
            costs[:, 0], source, pdf["probability"] * pdf["mean_seconds"].fillna(0)
        )
        costs[source, 1] = 1
        seconds, count = np.linalg.solve(coefficients, costs).T
        return pd.DataFrame(
            {"step": steps, "expected_seconds": seconds, "expected_moves": count}
        )

    output_schema = "step string, expected_seconds double, expected_moves double"
    return transitions.groupBy().applyInPandas(solve_markov_chain, output_schema)


def biometric_attempt_funnel(log: DataFrame) -> DataFrame:
    """Count, per day, the completed votes that reach and that end at each fingerprint attempt."""
    attempt_steps = lit(list(vocabulary.ATTEMPT_STEPS))
    votes = (
        vote_steps(log)
        .groupBy("log_file_name", "vote_no")
        .agg(
            F.max(array_position(attempt_steps, col("step"))).alias("depth"),
            bool_or(is_step_in("MANUAL")).alias("manual"),
            bool_or(is_step_in("DONE")).alias("closed"),
            F.max(when(is_step_in("DONE"), to_date("datetime"))).alias("vote_date"),
        )
    )
    outcomes = (
        votes.where("closed AND depth > 0")
        .groupBy("vote_date", "depth", "manual")
        .count()
    )

    def count_votes_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_last_attempt = col("depth") == col("attempt_no")
    return (
        outcomes.withColumn(
            "attempt_no", explode(sequence(lit(1), size(attempt_steps)))
        )
        .groupBy("vote_date", "attempt_no")
        .agg(
            count_votes_if(col("depth") >= col("attempt_no")).alias("reached"),
            count_votes_if(is_last_attempt & ~col("manual")).alias("accepted"),
            count_votes_if(is_last_attempt & col("manual")).alias("released"),
        )
        .withColumn("accept_rate", try_divide("accepted", "reached"))
    )


def office_choice_times(log: DataFrame) -> DataFrame:
    """Aggregate choice durations by day and office, timed from booth entry or the prior choice."""
    return (
        _compute_choice_durations(log)
        .where(isnotnull("office") & (col("seconds") >= 0))
        .groupBy(to_date("datetime").alias("vote_date"), "office")
        .agg(
            F.count("*").alias("choices"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


@per_log
def _compute_choice_durations(log: DataFrame, logs: GroupSpec) -> DataFrame:
    choice_pattern = rf"\A{vocabulary.CHOICE_PREFIX}([0-9]+)\z"
    lines = log.where(
        (col("operation_label_2") == vocabulary.VOTING_APPLICATION)
        & (is_step_message("ENABLED", "DONE") | col("operation").rlike(choice_pattern))
    ).select(
        *("log_file_name", "line_no", "datetime"),
        empty_as_null(regexp_extract("operation", choice_pattern, 1)).alias("office"),
        is_step_message("DONE").alias("leaves_booth"),
    )
    order = logs.by_position("line_no")
    start = previous_value(when(~col("leaves_booth"), col("datetime")))
    seconds = start.then(lambda started_at: seconds_between(started_at, "datetime"))
    return order.scan(order.distinct(lines), seconds=seconds)
