"""Shared log line predicates and helpers for applying transformations per log file."""

from collections.abc import Callable
from functools import partial, reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from boothlog import vocabulary
from boothlog.functions.text import classify, empty_as_null
from boothlog.operators.units import GroupSpec, apply_per_group

LogTransform = Callable[[DataFrame, GroupSpec], DataFrame]

PHASE_MESSAGES = {
    phase: [vocabulary.STEP_MESSAGES[step] for step in steps]
    for phase, steps in vocabulary.PHASE_STEPS.items()
}

# Log file names end with the municipality, zone and section codes.
FILE_NAME_TAGS = ("municipio", "zona", "secao")
_FILE_NAME_PATTERN = r"-([0-9]+)-([0-9]+)-([0-9]+)\.csv\z"


def apply_per_log(df: DataFrame, *transforms: LogTransform) -> DataFrame:
    """Chain per-log transformations so that they share one size check and one shuffle."""
    return apply_per_group(
        df,
        ["log_file_name"],
        lambda subset, logs: reduce(
            lambda acc, transform: transform(acc, logs), transforms, subset
        ),
    )


def per_log(plan: LogTransform) -> Callable[..., DataFrame]:
    """Decorate a per-log transformation to make its ``logs`` argument optional.

    ``plan(df)`` first detects which logs are too large for one task. Use ``plan(df, logs)``
    inside another per-log transformation, which has already run that check.
    """

    @wraps(plan)
    def wrapper(df: DataFrame, logs: GroupSpec | None = None, **kwargs) -> DataFrame:
        transform = partial(plan, **kwargs)
        return apply_per_log(df, transform) if logs is None else transform(df, logs)

    return wrapper


def extract_file_name_tag(tag: str) -> Column:
    """Extract one of ``FILE_NAME_TAGS`` from the file name, or null if the name does not match."""
    group_index = FILE_NAME_TAGS.index(tag) + 1
    return empty_as_null(
        regexp_extract("log_file_name", _FILE_NAME_PATTERN, group_index)
    )


def is_election_application() -> Column:
    """Return whether the line was logged by the voting or setup application."""
    return col("operation_label_2").isin(*vocabulary.ELECTION_APPLICATIONS)


def is_step_message(*steps: str) -> Column:
    """Return whether the line's message matches any of the given steps."""
    return col("operation").isin(*(vocabulary.STEP_MESSAGES[step] for step in steps))


def is_vote_message() -> Column:
    """Return whether the line's message matches any step of a real or rehearsal vote."""
    return is_step_message(*vocabulary.STEP_MESSAGES)


def is_vote_step() -> Column:
    """Return whether the line is a step of a real vote."""
    return is_election_application() & is_vote_message()


def is_counted_vote() -> Column:
    """Return whether the line completes a real vote."""
    return is_election_application() & is_step_message("DONE")


def is_error() -> Column:
    """Return whether the line was logged at error level."""
    return col("operation_label") == vocabulary.ERROR_LEVEL


def step_name() -> Column:
    """Map the line's vote message to its step name, or null for any other message."""
    rules = {step: [message] for step, message in vocabulary.STEP_MESSAGES.items()}
    return classify(col("operation"), rules)


def step_to_message(step: Column) -> Column:
    """Map a step name to its log message, the inverse of :func:`step_name`."""
    return classify(
        step, {message: [name] for name, message in vocabulary.STEP_MESSAGES.items()}
    )


def is_step_in(*steps: str) -> Column:
    """Return whether the ``step`` column matches any of the given steps."""
    return col("step").isin(*steps)


def switches_to_battery() -> Column:
    """Return true for a switch to battery power, false for a switch to mains, otherwise null."""
    message = col("operation")
    is_switch = message.isin(vocabulary.BATTERY_MESSAGE, vocabulary.MAINS_MESSAGE)
    return when(is_switch, message == vocabulary.BATTERY_MESSAGE)
