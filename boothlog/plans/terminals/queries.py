"""Entry points that run the terminal queries against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.terminals import (
    availability,
    batteries,
    fleet,
    incidents,
    lifecycle,
)
from boothlog.sources.tables import read_log, read_table


def battery_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which terminals ran on battery and the votes cast in each."""
    return incidents.battery_intervals(read_log(spark, data_dir))


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify where in the voting process each error occurred."""
    return incidents.error_context(read_log(spark, data_dir))


def clock_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect backward jumps in each terminal's clock."""
    return incidents.clock_regressions(read_log(spark, data_dir))


def opening_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's delay in opening the polls and whether it closed them."""
    return availability.opening_delays(
        read_log(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )


def terminal_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect terminal replacements within a section and compute the resulting downtime."""
    return availability.terminal_swaps(read_log(spark, data_dir))


def terminal_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alerts and errors per terminal, with its model and age."""
    return fleet.terminal_fleet_health(
        read_log(spark, data_dir), read_table(spark, data_dir, "terminals")
    )


def terminal_section_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sections that are connected through shared or relocated terminals."""
    return fleet.terminal_section_groups(read_log(spark, data_dir))


def battery_endurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's battery life and whether it is shorter than a polling day."""
    return batteries.battery_endurance(
        read_table(spark, data_dir, "battery_readings"),
        read_table(spark, data_dir, "terminals"),
    )


def audit_terminal_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll opening with its load, seal, self-tests, report and recorded result."""
    return lifecycle.audit_terminal_lifecycle(read_log(spark, data_dir))
