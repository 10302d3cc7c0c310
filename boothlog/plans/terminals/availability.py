"""Section downtime: late openings, missing closing events and terminal swaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pmod,
    substring_index,
    to_date,
    when,
)

from boothlog import vocabulary
from boothlog.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    seconds_between,
)
from boothlog.functions.text import fix_mojibake
from boothlog.operators.folds import previous_value
from boothlog.operators.units import Ordering, GroupSpec, apply_per_group
from boothlog.plans.logs import is_election_application, is_counted_vote
from boothlog.plans.metadata.places import log_places
from boothlog.plans.turnout.national_clock import POLLS_OPEN
from boothlog.sources.scratch import stage

_SECTION_DAY_KEY = ("uf", "zona", "secao", "vote_date")


def opening_delays(log: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the opening time, delay and closing time for each log and day the polls opened.

    The delay is measured in national time and is null if the log's municipality is unknown. A null
    ``closed_at`` means the terminal failed or its log was truncated. Mojibake is fixed first.
    """
    messages = (vocabulary.OPENING_MESSAGE, vocabulary.CLOSING_MESSAGE)

    def get_event_time(message: str) -> Column:
        return when(col("operation") == message, col("datetime"))

    polling_days = (
        log.withColumn("operation", fix_mojibake(col("operation")))
        .filter(is_election_application() & col("operation").isin(*messages))
        .groupBy("log_file_name", to_date("datetime").alias("vote_date"))
        .agg(
            F.min(get_event_time(vocabulary.OPENING_MESSAGE)).alias("opened_at"),
            F.max(get_event_time(vocabulary.CLOSING_MESSAGE)).alias("closed_at"),
        )
        .filter(isnotnull("opened_at"))
    )
    scheduled_opening = (
        POLLS_OPEN + col("clock_offset_hours").cast("long") * SECONDS_PER_HOUR
    )
    delay = pmod(epoch_seconds("opened_at"), lit(SECONDS_PER_DAY)) - scheduled_opening
    enriched = polling_days.join(log_places(log), "log_file_name").join(
        municipalities, "municipio", "left"
    )
    return enriched.select(*polling_days.columns, delay.alias("delay_seconds"))


def terminal_swaps(log: DataFrame) -> DataFrame:
    """Return each terminal swap per section and day, with the downtime between counted votes.

    Terminals that log the placeholder serial are distinguished by the ``tN`` prefix of their file
    names. A negative ``downtime_seconds`` means that both terminals accepted votes concurrently.
    """
    time_range_aggs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    slot = substring_index(substring_index("log_file_name", "/", -1), "-", 1)
    is_placeholder = col("some_id") == vocabulary.PLACEHOLDER_SERIAL
    active_periods = (
        log.filter(is_counted_vote() & isnotnull("datetime") & isnotnull("some_id"))
        .withColumns(dict.fromkeys(("first_at", "last_at"), col("datetime")))
        .groupBy(
            "log_file_name", "uf", "some_id", to_date("datetime").alias("vote_date")
        )
        .agg(*time_range_aggs)
        .join(log_places(log), "log_file_name")
        .dropna(subset=["zona", "secao"])
        .groupBy(
            *_SECTION_DAY_KEY,
            "some_id",
            when(is_placeholder, slot).otherwise("").alias("slot"),
        )
        .agg(*time_range_aggs)
    )

    def add_previous_terminal(df: DataFrame, group_spec: GroupSpec) -> DataFrame:
        start = col("first_at")
        order = Ordering(
            group_spec, by=(start, col("some_id"), col("slot")), blocks=(start,)
        )
        return order.scan(
            df,
            old_serial=previous_value(col("some_id")),
            stopped_at=previous_value(col("last_at")),
        )

    lagged = apply_per_group(
        stage(active_periods, "stints"), _SECTION_DAY_KEY, add_previous_terminal
    )
    return lagged.filter(isnotnull("old_serial")).select(
        *_SECTION_DAY_KEY,
        "old_serial",
        col("some_id").alias("new_serial"),
        "stopped_at",
        col("first_at").alias("resumed_at"),
        seconds_between("stopped_at", "first_at").alias("downtime_seconds"),
    )
