"""Fingerprint match scores by attempt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, regexp_extract

from boothlog import vocabulary
from boothlog.functions.text import empty_as_null
from boothlog.operators.folds import forward_fill
from boothlog.operators.quantiles import exact_quantiles
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import (
    is_step_in,
    is_election_application,
    is_vote_message,
    per_log,
    step_name,
)
from boothlog.plans.quality.repeats import EVENT_KEY, deduplicate_event_lines

_SCORE_QUANTILES = {"lowest_score": 0.0, "median_score": 0.5, "highest_score": 1.0}
_READING_PATTERN = rf"\A(?:{vocabulary.READING_ACCEPTED_PREFIX}|{vocabulary.READING_REFUSED_PREFIX})([0-9]+)\z"


def fingerprint_scores(log: DataFrame) -> DataFrame:
    """Summarise match scores of accepted and rejected readings per terminal model and attempt.

    The scores show each model's acceptance threshold and whether retries get closer to it.
    Each reading is assigned to the preceding step in file order and excluded unless that step is
    an attempt. Readings are deduplicated across files.
    """
    group_keys = ["modelo_urna", "step", "accepted"]
    readings = _extract_readings(log).filter(
        is_step_in(*vocabulary.ATTEMPT_STEPS) & isnotnull("score")
    )
    scores = exact_quantiles(
        deduplicate_event_lines(readings), group_keys, "score", _SCORE_QUANTILES
    )
    return scores.withColumnRenamed("count", "readings")


@per_log
def _extract_readings(log: DataFrame, logs: GroupSpec) -> DataFrame:
    message = col("operation")
    model_tag = vocabulary.MODEL_ANNOUNCEMENT
    is_relevant = (
        is_vote_message()
        | message.contains(model_tag.keyword)
        | message.rlike(_READING_PATTERN)
    )
    lines = log.filter(is_election_application() & is_relevant).select(
        "log_file_name",
        "line_no",
        *EVENT_KEY,
        model_tag.stated(message).alias("modelo_urna"),
        step_name().alias("step"),
        message.startswith(vocabulary.READING_ACCEPTED_PREFIX).alias("accepted"),
        empty_as_null(regexp_extract(message, _READING_PATTERN, 1))
        .try_cast("int")
        .alias("score"),
    )
    order = logs.by_position("line_no")
    forward_fills = {name: forward_fill(col(name)) for name in ("modelo_urna", "step")}
    return order.scan(order.distinct(lines), **forward_fills)
