"""Votes normalised to national time. Terminals log local time, but all polls open at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, pmod, zeroifnull

from boothlog.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
)
from boothlog.plans.votes.statistics import SECTION_KEY, filter_finished_votes

POLLS_OPEN = 8 * SECONDS_PER_HOUR
POLLS_CLOSE = 17 * SECONDS_PER_HOUR


def national_turnout_curve(
    statistics: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count votes per round, region and 15-minute slot, with a running total.

    A vote in an unknown municipality keeps its local time and has a null region.
    """
    slot_counts = (
        _with_national_second(statistics, municipalities, "left")
        .groupBy(
            "NR_TURNO",
            "region_name",
            floor_to(col("second"), 15 * SECONDS_PER_MINUTE).alias("slot"),
        )
        .agg(count("*").alias("votes"))
    )
    cumulative_window = Window.partitionBy("NR_TURNO", "region_name").orderBy("slot")
    return slot_counts.select(
        "NR_TURNO",
        "region_name",
        from_epoch_seconds(col("slot")).alias("slot_start"),
        "votes",
        F.sum("votes").over(cumulative_window).alias("cumulative_votes"),
    )


def votes_outside_polling_hours(
    statistics: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return sections with early votes (clock error) or late votes (clock error or a queue)."""
    time_of_day = pmod("second", lit(SECONDS_PER_DAY))
    return (
        _with_national_second(statistics, municipalities, "inner")
        .groupBy(*SECTION_KEY)
        .agg(
            count("*").alias("votes"),
            count_if(time_of_day < POLLS_OPEN).alias("early_votes"),
            count_if(time_of_day > POLLS_CLOSE).alias("late_votes"),
            greatest(F.max(time_of_day) - POLLS_CLOSE, lit(0)).alias("overrun_seconds"),
        )
        .filter(col("early_votes") + col("late_votes") > 0)
    )


def _with_national_second(
    statistics: DataFrame, municipalities: DataFrame, how: str
) -> DataFrame:
    votes = filter_finished_votes(statistics).join(
        municipalities, col("NR_MUNICIPIO") == col("municipio"), how
    )
    offset_seconds = zeroifnull("clock_offset_hours").cast("long") * SECONDS_PER_HOUR
    return votes.withColumn("second", epoch_seconds("DT_FIM_VOTO") - offset_seconds)
