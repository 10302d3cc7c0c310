"""Refused voter identifications and the time lost to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when, zeroifnull

from boothlog.functions.text import classify, contains_any_keyword
from boothlog.operators.folds import forward_fill, previous_value
from boothlog.operators.segments import seconds_since_previous
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import is_step_in, apply_per_log, is_election_application
from boothlog.plans.quality.repeats import EVENT_KEY, deduplicate_event_lines
from boothlog.plans.votes.extraction import ANNOUNCED_SECTION_KEY
from boothlog.vocabulary import ANNOUNCEMENTS, REFUSAL_MESSAGES, STEP_MESSAGES

_TAGS = [tag for tag in ANNOUNCEMENTS if tag.name in ANNOUNCED_SECTION_KEY]
_STEPS = {
    step: STEP_MESSAGES[step] for step in ("AWAIT", "TYPED", "DONE")
} | REFUSAL_MESSAGES


def turned_away_voters(log: DataFrame) -> DataFrame:
    """Aggregate identifications, refusals by type and seconds lost per announced section.

    A refusal's cost is the time elapsed since the voter ID was entered. It counts as ``untimed``
    if ID entry was not the previous step, or if the elapsed time is null or negative. Events are
    deduplicated across files.
    """
    message = col("operation")
    is_relevant = message.isin(*_STEPS.values()) | contains_any_keyword(message, _TAGS)
    lines = log.filter(is_election_application() & is_relevant).select(
        *("log_file_name", "line_no", "uf", *EVENT_KEY),
        classify(message, {step: [text] for step, text in _STEPS.items()}).alias(
            "step"
        ),
        *(tag.stated(message).alias(tag.name) for tag in _TAGS),
    )
    is_refusal = is_step_in(*REFUSAL_MESSAGES)
    return (
        deduplicate_event_lines(apply_per_log(lines, _compute_refusal_costs))
        .groupBy(*ANNOUNCED_SECTION_KEY)
        .agg(
            count_if(is_step_in("TYPED")).alias("identifications"),
            *(
                count_if(is_step_in(refusal_type)).alias(refusal_type)
                for refusal_type in REFUSAL_MESSAGES
            ),
            count_if(is_refusal & isnull("cost")).alias("untimed"),
            zeroifnull(F.sum(when(is_refusal, col("cost")))).alias("lost_seconds"),
        )
    )


def _compute_refusal_costs(lines: DataFrame, logs: GroupSpec) -> DataFrame:
    order = logs.by_position("line_no")
    forward_fills = {tag.name: forward_fill(col(tag.name)) for tag in _TAGS}
    steps = order.scan(
        order.scan(order.distinct(lines), **forward_fills).filter(isnotnull("step")),
        after_typing=previous_value(is_step_in("TYPED")),
        cost=seconds_since_previous("datetime"),
    )
    valid_cost = when(col("after_typing") & (col("cost") >= 0), col("cost"))
    return (
        steps.filter(~is_step_in("AWAIT", "DONE"))
        .withColumn("cost", valid_cost)
        .drop("after_typing")
    )
